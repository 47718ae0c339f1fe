"""Archive fixity and tool calls; archives, conversations and tools are made up for the tests."""

import json
import random

import pytest

from strata.llm import tool_calls
from strata.llm.archive_fixity import damaged_records
from strata.llm.tool_calls import link_tool_calls

ARCHIVE = "archive string, offset bigint, content string, hash string, node int"


def test_damage_is_located(spark):
    records = [(f"a{k}", i * 90_000, f"record {k} {i}", "x", 0) for k in range(3)
               for i in range(80)] + [("a0", 10**9, None, "x", 0),
               (None, 5, "kept", "x", 0), (None, 7, "lost", "x", 0), ("a1", None, "old", "x", 0)]
    replica = [r for r in records if r[:2] != ("a1", 180_000)][:-2]
    replica[5] = (*replica[5][:2], "damaged", "x", 0)
    replica += [("a2", 17, "new", "x", 0), ("a1", None, "edited", "x", 0), records[9]]
    original = spark.createDataFrame(records, ARCHIVE)
    found = damaged_records(original, spark.createDataFrame(replica, ARCHIVE)).collect()
    assert {(r.archive, r.offset, r.damage) for r in found} == {
        ("a1", 180_000, "missing"), ("a0", 450_000, "altered"), ("a2", 17, "extra"),
        ("a0", 810_000, "altered"), (None, 7, "missing"), ("a1", None, "altered")}
    assert damaged_records(original, original).isEmpty()
    assert damaged_records(original.limit(0), original.limit(0)).isEmpty()
    assert damaged_records(original, original.where("archive is distinct from 'a2'")).count() == 80


def test_every_copy_at_an_offset_counts(spark):
    def records(*copies):
        return spark.createDataFrame([("a", offset, content, "x", 0) for offset, contents in
                                      enumerate(copies) for content in contents], ARCHIVE)
    # All orders of the hashes occur, so one of the changes lies between least and greatest.
    original = records("abc", "bca", "cab", "aab", "abb", ["a", None, None])
    replica = records("xbc", "bxa", "cax", "abb", "bba", [None, "a", None])
    found = damaged_records(original, replica).collect()
    assert {(r.offset, r.damage) for r in found} == {(i, "altered") for i in range(4)}


def test_calls_are_linked_ordered_and_checked(spark):
    tools = {"add": {"type": "object", "required": ["a"], "additionalProperties": False,
                     "properties": {"a": {"type": "integer", "maximum": 5}}}}
    calls = spark.createDataFrame([
        (1, "c", 4, "add", '{"a": 3.0}', ["b"]), (1, "b", 3, "add", '{"a": 9}', ["a", "gone"]),
        (1, "a", 2, "add", '{"b": 1}', []), (1, "a", 2, "add", '{"b": 1}', []),
        (1, "x", 5, "none", "not json", ["y"]), (1, "y", 6, "add", None, ["x"]),
        (2, "a", 1, "add", '{"a": 1}', None)],
        "conv_id bigint, call_id string, turn bigint, name string, arguments string, "
        "needs array<string>")
    results = spark.createDataFrame([(1, "a", 3, "é"), (1, "b", 4, None), (1, "c", 5, "ok"),
                                     (3, "z", 1, "lost")],
                                    "conv_id bigint, call_id string, turn bigint, content string")
    rows = {(r.conv_id, r.call_id): r for r in link_tool_calls(calls, results, tools).collect()}
    assert {k: (r.level, r.status) for k, r in rows.items()} == {
        (1, "a"): (0, "linked"), (1, "b"): (1, "linked"), (1, "c"): (2, "linked"),
        (1, "x"): (None, "circular"), (1, "y"): (None, "circular"), (2, "a"): (0, "no result"),
        (3, "z"): (0, "no call")}
    assert rows[1, "a"].errors == ["$.a: missing", "$.b: unknown"]
    assert rows[1, "b"].errors == [
        "$.a: out of range"]
    assert rows[1, "a"].message == '{"arguments":{"b":1},"id":"a","name":"add","result":"é"}'
    assert link_tool_calls(calls.limit(0), results.limit(0), tools).isEmpty()


def test_ids_used_again_keep_every_call_and_result(spark):
    calls = spark.createDataFrame([
        (1, "call_0", 1, "add", "1", []), (1, "call_0", 3, "add", "2", ["call_0"]),
        (1, "call_0", 5, "add", "3", []), (1, "call_0", 5, "add", "4", ["call_1"]),
        (1, "call_0", 5, "add", "4", ["call_1"]), (1, "call_1", 4, "add", "5", ["call_0"]),
        (1, None, 7, "add", "6", ["call_1"]), (1, None, 7, "add", "7", None),
        (1, "late", None, "add", "8", None)],
        "conv_id bigint, call_id string, turn bigint, name string, arguments string, "
        "needs array<string>")
    results = spark.createDataFrame([
        (1, "call_0", 2, "r1"), (1, "call_0", 6, "r3"), (1, "call_0", 6, "r4"),
        (1, "call_0", 6, "r5"), (1, None, 8, "r6"), (1, "late", 9, "r8")],
        "conv_id bigint, call_id string, turn bigint, content string")
    rows = [(m.get("arguments"), m["result"], r.level, r.status, r.copies) for r in
            link_tool_calls(calls, results, {}).collect() for m in [json.loads(r.message)]]
    assert sorted(rows, key=str) == sorted([
        (1, "r1", 0, "linked", 2), (2, None, 1, "no result", 1), (3, "r3", 0, "linked", 2),
        (4, "r4", 3, "linked", 3), (None, "r5", 0, "no call", 1), (5, None, 2, "no result", 1),
        (6, None, 3, "no result", 1), (7, None, 0, "no result", 1),
        (None, "r6", 0, "no call", 1), (8, "r8", 0, "linked", 2)], key=str)


CALLS = ("conv_id bigint, call_id string, turn bigint, name string, arguments string, "
         "needs array<string>")


@pytest.mark.parametrize("large", [100_000, 0])
def test_levels_equal_following_every_need(spark, monkeypatch, large):
    monkeypatch.setattr(tool_calls, "LARGE", large)
    pick = random.Random(6)
    needs = {(c, i): sorted({pick.randrange(12) for _ in range(pick.choice([0, 1, 2]))
                             if pick.random() < 0.9} - {i}) for c in range(8) for i in range(12)}

    def level(call, seen=()):
        if call in seen:
            return None
        below = [level((call[0], i), (*seen, call)) for i in needs[call]]
        return None if None in below else max(below, default=-1) + 1

    # Every id is used once, so needs mean that call wherever it stands.
    calls = spark.createDataFrame([(c, str(i), i, "f", "{}", list(map(str, n)))
                                   for (c, i), n in needs.items()], CALLS)
    results = spark.createDataFrame([], "conv_id bigint, call_id string, turn bigint, content string")
    found = link_tool_calls(calls, results, {"f": {}}).collect()
    assert {(r.conv_id, int(r.call_id)): r.level for r in found} == {c: level(c) for c in needs}


def test_long_chains_and_untidy_arguments(spark):
    schema = {"properties": {"q": {"type": ["string", "null"]}}}
    chain = [(1, f"c{i}", i, "f", '{"q": null}', [f"c{i - 1}"]) for i in range(300)]
    # Made up: half of a surrogate pair, as output that was cut off has it.
    untidy = [(2, "a", 1, "f", r'{"q": "x\ud83d"}', []), (2, "b", 2, "f", r'{"q": 5, "\udc00": 1}', [])]
    results = spark.createDataFrame([], "conv_id bigint, call_id string, turn bigint, content string")
    rows = {(r.conv_id, r.call_id): r for r in link_tool_calls(
        spark.createDataFrame(chain + untidy, CALLS), results, {"f": schema}).collect()}
    assert all(rows[1, f"c{i}"].level == i and not rows[1, f"c{i}"].errors for i in range(300))
    assert json.loads(rows[2, "a"].message)["arguments"] == {"q": "x\ud83d"}
    assert rows[2, "b"].errors == ["$.q: not of type string or null"]
