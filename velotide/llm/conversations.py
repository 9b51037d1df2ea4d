"""Find and repair damaged conversations: missing, blank, repeated and cut-off turns,
and roles out of order.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in turn. A repair edits each turn: keep it (K), give it the role that
is due (R), delete it (D), or insert an empty turn of the role that is due before it
(I). Blank and repeated turns must go, and keeping a cut-off one costs extra. The
cheapest edits are a shortest path through a lattice of turns and last roles, found
by an auction: a path grows along the cheapest arc while its end's price covers it,
else the price rises and the path shrinks. Settled prices show which arcs lie on
shortest paths; of these, the path with the least letters is taken.

Turns are ordered by turn number, null first, then by role and a digest of the text.
A null role or text counts as one space. Texts pass through one at a time, so a
conversation may be longer than memory; its edits, a letter per turn, must fit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}  # by the initial of the last role
ROLES = {"u": "user", "a": "assistant"}
BLANKS = " \t\n\x0b\x0c\r"
END = "."
BATCH_BYTES = 4_000_000


def _arcs(code: str, last: str) -> list[tuple[str, int, bool, str]]:
    """The edits open after a turn of role ``last`` when ``code`` is next: letter,
    cost, whether they use up the next turn, and the last role after them.

    A turn's code is its role's initial (o for others), upper-case if it is cut off,
    or x if it must go.
    """
    due = DUE[last]
    arcs = [("I", INSERT, False, due)]
    if code == END:
        return arcs + [("", 0, True, "")] * (last in ("", "a"))
    arcs.append(("D", DELETE, True, last))
    if code != "x":
        extra = CUT_OFF if code.isupper() else 0
        arcs.append(("R", REROLE + extra, True, due))
        if code.lower() == due or (code.lower() == "s" and last == ""):
            arcs.append(("K", extra, True, code.lower()))
    return arcs


ARCS = {(code, last): _arcs(code, last) for code in "suaoSUAOx" + END for last in DUE}


def _settle(code: str, after: dict[str, int]) -> dict[str, int]:
    """The cost to the end from before a turn, by last role, given that from after it."""
    prices = dict.fromkeys(DUE, min(after.values()))  # never above the cost, as an auction needs
    for origin in DUE:
        path, arrived = [origin], False
        while not arrived:
            end = path[-1]
            cost, _, uses, then = min((cost + (after if uses else prices)[then], letter, uses, then)
                                      for letter, cost, uses, then in ARCS[code, end])
            if cost > prices[end]:
                prices[end] = cost
                path = path[:-1] or path
            elif uses:
                arrived = True
            else:
                path.append(then)
    return prices


def cheapest_edits(codes: str) -> tuple[int, str]:
    """The least cost of a repair, and its edits; of equal ones the least in ASCII order."""
    codes += END
    prices = [{"": 0}]
    for code in reversed(codes):
        prices.append(_settle(code, prices[-1]))
    prices.reverse()
    edits, place, last = [], 0, ""
    while place < len(codes):
        letter, uses, last = min((letter, uses, then) for letter, cost, uses, then in ARCS[codes[place], last]
                                 if prices[place][last] == cost + prices[place + uses][then])
        edits.append(letter)
        place += uses
    return prices[0][""], "".join(edits)


@F.arrow_udf(StructType([StructField("cost", LongType()), StructField("edits", StringType())]))
def _edits(codes: pa.Array) -> pa.Array:
    codes = codes.dictionary_encode()  # many conversations look alike
    found = [cheapest_edits(c) for c in codes.dictionary.to_pylist()]
    return pa.StructArray.from_arrays([pa.array([c for c, _ in found], pa.int64()).take(codes.indices),
                                       pa.array([e for _, e in found], pa.string()).take(codes.indices)], ["cost", "edits"])


def _turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    words = F.coalesce(F.col(f"`{text}`"), F.lit(" "))
    return turns.select(F.col(f"`{conversation}`").alias("conversation"), F.col(f"`{turn}`").alias("turn"),
                        F.coalesce(F.col(f"`{role}`"), F.lit(" ")).alias("role"), words.alias("text"),
                        F.unhex(F.sha2(words, 256)).alias("digest"))


def diagnose(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
             text: str = "text") -> DataFrame:
    """One row per conversation: ``conversation``, ``gaps`` (missing turn numbers), how many
    turns are ``blank``, else ``duplicate`` (same role and text as an earlier one), else
    ``truncated`` (no . ! or ? at the end), ``illegal`` (neighbours whose roles may not
    follow each other), and the ``cost`` and ``edits`` of the cheapest repair."""
    ended = F.rtrim("text", F.lit(BLANKS))
    initial = F.substring("role", 1, 1)
    # Only small columns are shuffled; both windows and the grouping share one shuffle.
    marked = _turns(turns, conversation, turn, role, text).select(
        "conversation", "turn", "role", "digest", (ended == "").alias("blank"), initial.alias("initial"),
        (~F.right(ended, F.lit(1)).isin(".", "!", "?")).alias("open"))
    order = Window.partitionBy("conversation").orderBy(F.asc_nulls_first("turn"), "role", "digest")
    placed = marked.withColumns({
        "place": F.row_number().over(order),
        "illegal": ~F.concat(F.lag("initial").over(order), "initial").isin("su", "ua", "au"),
        "new": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))})
    same = Window.partitionBy("conversation", "role", "digest").orderBy("place")
    fault = (F.when(F.col("blank"), "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(F.col("open"), "truncated").otherwise(""))
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    coded = placed.withColumn("fault", fault).withColumn(
        "code", F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known))
        .otherwise(known))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_if("new")
    return (coded.groupBy("conversation")
            .agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
                 *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
                 F.count_if("illegal").alias("illegal"),
                 F.expr("listagg(code, '') within group (order by place)").alias("codes"))
            .withColumn("repair", _edits("codes")).select("*", "repair.*").drop("codes", "repair"))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The conversation, role and text of each repaired turn, and the conversation with
    two nulls at its end. Each conversation comes as its edits, then its turns."""
    conversation, edits, last = None, None, ""

    def inserted():
        nonlocal last
        while (edit := next(edits, "")) == "I":
            last = DUE[last]
            yield conversation, ROLES[last], ""
        return edit

    for batch in batches:
        for key, planned, role, text in zip(*(batch.column(c).to_pylist() for c in ("conversation", "edits", "role", "text"))):
            if planned is not None:
                if edits is not None:
                    yield from inserted()
                    yield conversation, None, None
                conversation, edits, last = key, iter(planned), ""
                continue
            edit = yield from inserted()
            if edit == "R":
                role = ROLES[DUE[last]]
            if edit != "D":
                last = role[:1]
                yield conversation, role, text
    if edits is not None:
        yield from inserted()
        yield conversation, None, None


def _with_edits(turns: DataFrame, found: DataFrame, *columns: str) -> DataFrame:
    """The turns of each conversation in order, after a row with its edits."""
    rows = _turns(turns, *columns)
    plans = found.select("conversation", "edits")
    return (rows.withColumn("edits", F.lit(None).cast("string")).unionByName(plans, allowMissingColumns=True)
            .repartition("conversation")
            .sortWithinPartitions("conversation", F.isnull("edits"), F.asc_nulls_first("turn"), "role", "digest")
            .select("conversation", "edits", "role", "text"))


def repair(turns: DataFrame, found: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> DataFrame:
    """The repaired turns, numbered from 0: ``conversation``, ``turn``, ``role``, ``text``.
    ``found`` is what ``diagnose`` says of the same turns."""
    rows = _with_edits(turns, found, conversation, turn, role, text)
    kind = rows.schema["conversation"].dataType

    def repaired(batches):
        columns, size, place, names = ([], [], [], []), 0, 0, ["conversation", "turn", "role", "text"]
        for key, said_by, said in _repaired(batches):
            if said_by is None:
                place = 0
                continue
            for column, value in zip(columns, (key, place, said_by, said)):
                column.append(value)
            place, size = place + 1, size + len(said) + 50
            if size > BATCH_BYTES:
                yield _batch(columns, names, kind)
                columns, size = ([], [], [], []), 0
        yield _batch(columns, names, kind)

    return rows.mapInArrow(repaired, f"conversation {kind.simpleString()}, turn long, role string, text string")


def repaired_digests(turns: DataFrame, found: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                     role: str = "role", text: str = "text") -> DataFrame:
    """For each ``conversation``, the SHA-256 of its repaired turns, each as role, colon
    and text, with line breaks between them."""
    rows = _with_edits(turns, found, conversation, turn, role, text)
    kind = rows.schema["conversation"].dataType

    def digests(batches):
        columns, digest, between = ([], []), hashlib.sha256(), ""
        for key, said_by, said in _repaired(batches):
            if said_by is not None:
                digest.update(f"{between}{said_by}:{said}".encode())
                between = "\n"
                continue
            columns[0].append(key)
            columns[1].append(digest.hexdigest())
            digest, between = hashlib.sha256(), ""
        yield _batch(columns, ["conversation", "sha256"], kind)

    return rows.mapInArrow(digests, f"conversation {kind.simpleString()}, sha256 string")


def _batch(columns: tuple[list, ...], names: list[str], kind) -> pa.RecordBatch:
    from pyspark.sql.pandas.types import to_arrow_type

    types = {"conversation": to_arrow_type(kind), "turn": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array(c, types.get(n, pa.string())) for c, n in zip(columns, names)], names)
