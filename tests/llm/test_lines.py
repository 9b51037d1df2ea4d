"""Repeated lines against a plain walk over all windows. All texts are made up."""

from __future__ import annotations

import random

from velotide.llm.lines import WINDOW, remove_repeated_lines


def _walk(rows):
    """Each row's text without the windows that a smaller key, or an earlier place, has."""
    seen, out = set(), {}
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        lines = (text or "").split("\n")
        gone = set()
        for at in range(len(lines) - WINDOW + 1):
            window = tuple(lines[at: at + WINDOW])
            if not "".join(window).strip(" "):
                continue
            if window in seen:
                gone.update(range(at, at + WINDOW))
            seen.add(window)
        out[key] = None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return out


def _rows():
    rng = random.Random(3)
    rows = [(i, "\n".join(rng.choice(["a", "b", "", " ", "ü,", "d"]) for _ in range(rng.randrange(14)))) for i in range(60)]
    block = [f"shared {i}" for i in range(9)]
    rows += [(100 + i, "\n".join([f"own {i}", *block[i: i + 5], "", f"end {i}"])) for i in range(5)]
    rows += [(200, None), (201, ""), (202, "\n\n\n"), (203, "x\r\ny\r\nz"), (None, "shared 0\nshared 1\nshared 2")]
    return rows


def test_equals_a_plain_walk(spark):
    rows = _rows()
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert {r.doc_id: r.text for r in found.collect()} == _walk(rows)


def test_other_case_of_the_column_name_and_extra_columns(spark):
    rows = [(i, "one\ntwo\nthree\nfour", i, 7) for i in (1, 2)]
    frame = spark.createDataFrame(rows, "doc_id long, Text string, key long, Removed int")
    found = remove_repeated_lines(frame, removed="removed")
    assert found.columns == ["doc_id", "Text", "key", "removed"]
    assert sorted(map(tuple, found.collect())) == [(1, "one\ntwo\nthree\nfour", 1, 0), (2, "", 2, 2)]


def test_very_long_text_that_repeats_itself(spark):
    lines = [f"line {i}" for i in range(60_000)]
    frame = spark.createDataFrame([(1, "\n".join(lines + ["middle"] + lines + ["end"]))], "doc_id long, text string")
    assert remove_repeated_lines(frame).first().text == "\n".join(lines + ["middle", "end"])
