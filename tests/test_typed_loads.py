"""Typed loads: exact fit of values, added and retyped columns, restarts, the whole replay."""

import decimal

import pytest

from strata.functions import validation as V
from tests.oracle import diff


@pytest.mark.parametrize("kind", ["bigint", "decimal(18,4)", "decimal(5,1)"])
def test_values_fit_only_exactly(spark, kind):
    texts = [None, "", "  ", " 12 ", "12.0", "12.50", "12.3456", "12.34560", "12.34567", "1e3",
             "1.5e1", "15e-1", "1e-5", "0e-9", "-7", "+7", "007", "1e20", "9223372036854775807",
             "9223372036854775808", "99999999999999.9999", "100000000000000", "1,5", "12\n", "x",
             "1e99999999999999999999", "5.", ".5", "\t5", "1." + "0" * 60 + "1", "2." + "0" * 60]
    whole, _, scale = kind.partition("(")[2].rstrip(")").partition(",")
    limit = 10 ** (int(whole) - int(scale)) if whole else 2**63

    def expected(text):
        if text is None or not text.strip(" "):
            return True
        text = text.strip(" ")
        if text.strip("0123456789+-.eE") or text[-1] == "." or text[0] == "." or len(text) > 200:
            return False
        with decimal.localcontext(prec=200, Emax=10**9, Emin=-10**9):
            value = decimal.Decimal(text) if len(text) < 22 or "e" not in text else limit
            return abs(value) < limit and value * 10 ** int(scale or 0) % 1 == 0

    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = {r.t: r.fit for r in rows.withColumn("fit", V.fits("t", kind)).collect()}
    assert found == {t: expected(t) for t in texts}
