"""Finding credentials in text, weak candidates included when their other half is near.

Some strings give themselves away: assigned secrets, access keys and long hexadecimal strings.
Others (a bare 40-character string, an account name, an endpoint) mean little alone. They are
reported only when an identifier and a secret lie together in one scope of the text: no blank
line between them and no more than ``reach`` characters. Everything is worked out inside each
row, with no shuffle, and in time that grows with the number of parts found.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = r"AKIA[A-Z0-9]+"
#: Greedy, so these are the whole runs of at least 32 characters.
HEXADECIMAL = r"[0-9a-f]{32,}"
#: An account or client identifier, an endpoint, or a bare 40-character string.
WEAK = (
    r"""(?i:(?:client|account|tenant|user|access|login)_?(?:id|name))["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{4,}"""
    r"""|(?:https?|jdbc:[a-z]+|postgres|postgresql|mysql|mongodb|redis|amqps?|ftp|s3)://[^\s"'<>]+"""
    r"""|(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"""
)
#: Some lower-case word of these is in every text that has an assigned secret or an identifier.
SECRET_WORDS = ["passw", "secret", "token", "apikey", "api_key"]
IDENTIFIER_WORDS = ["akia", "client", "account", "tenant", "user", "access", "login"]
SCOPE_END = r"\n[ \t\r]*\n"
#: Kinds in the order in which spans with one start are listed. The first three are strong.
KINDS = ["assign", "access", "hex", "identifier", "endpoint", "secret"]
STRONG = 3
SPAN = "struct<start:int,kind:int,end:int>"
MARKED = "struct<start:int,kind:int,end:int,identified:int,secret:int,covered:int>"
STEP = 256


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def scan(items: Column, start: Column, state_type: str, out_type: str, step: Callable) -> Column:
    """Go through an array with a state: ``step(state, item)`` gives (next state, output).

    Returns the outputs. They are gathered in blocks, since adding to a long array copies it.
    """
    kind = f"struct<state:{state_type},out:array<{out_type}>>"

    def begin(state: Column) -> Column:
        return F.struct(state.alias("state"), F.array().alias("out")).cast(kind)

    def joined(made: Column, out: Column, more: Callable) -> Column:
        return named(made, lambda m: F.struct(m["state"].alias("state"), F.concat(out, more(m)).alias("out")))

    def one(acc: Column, item: Column) -> Column:
        state, out = step(acc["state"], item)
        return joined(F.struct(state.alias("state"), out.alias("item")), acc["out"], lambda m: F.array(m["item"]))

    def blocks(items: Column) -> Column:
        def block(acc: Column, first: Column) -> Column:
            inside = F.aggregate(F.slice(items, first, STEP), begin(acc["state"]), one)
            return joined(inside, acc["out"], lambda m: m["out"])

        firsts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(STEP))).otherwise(
            F.array().cast("array<int>")
        )
        return F.aggregate(firsts, begin(start), block)["out"]

    return named(items, blocks)


def has_any(text: Column, words: list[str]) -> Column:
    return reduce(Column.__or__, (text.contains(word) for word in words))


def places(text: Column, pattern: str, kind: Callable[[Column], Column], possible: Column) -> Column:
    """Spans of the leftmost non-overlapping matches, in characters; a null kind drops one.

    Texts where ``possible`` is false have no match; they are spared the slower search.
    """
    text = F.when(possible, text).otherwise("")
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = F.filter(
        F.zip_with(
            F.split(text, pattern, -1), matches,
            lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size"), kind(match).alias("kind")),
        ),
        lambda x: x["size"].isNotNull(),
    )
    spans = scan(
        found, F.lit(0), "int", SPAN,
        lambda at, x: (
            at + x["gap"] + x["size"],
            F.struct((at + x["gap"]).alias("start"), x["kind"].alias("kind"), (at + x["gap"] + x["size"]).alias("end")),
        ),
    )
    return F.filter(spans, lambda s: s["kind"].isNotNull())


def weak_kind(match: Column) -> Column:
    return F.when(match.rlike(r"^[a-z0-9]+(:[a-z]+)?://"), 4).when(match.rlike("[:=]"), 3).otherwise(5)


def link_parts(parts: Column, reach: int) -> Column:
    """Keep strong spans, and weak ones with an identifier and a secret near on any side.

    Sorted parts are joined with their nearest complements by one scan in each direction.
    """
    none = -(2**30)

    def near(place: Column, since: Column) -> Column:
        return F.when(since <= reach, 1).otherwise(0)

    # The state holds where the last identifier, the last secret and the strong text so far end.
    state = "struct<identifier:int,secret:int,strong:int>"
    nowhere = F.struct(F.lit(none).alias("identifier"), F.lit(none).alias("secret"), F.lit(-1).alias("strong"))

    def ahead(last: Column, x: Column) -> tuple[Column, Column]:
        scope_end = x["kind"] == -1
        now = F.struct(
            F.when(scope_end, none).when(x["kind"].isin(1, 3), x["end"]).otherwise(last["identifier"]).alias("identifier"),
            F.when(scope_end, none).when(x["kind"].isin(0, 2, 5), x["end"]).otherwise(last["secret"]).alias("secret"),
            F.when(x["kind"].between(0, STRONG - 1), F.greatest(last["strong"], x["end"])).otherwise(last["strong"]).alias("strong"),
        )
        marked = F.struct(
            x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"),
            F.when(x["kind"].isin(1, 3), 1).otherwise(near(x, x["start"] - last["identifier"])).alias("identified"),
            F.when(x["kind"].isin(0, 2, 5), 1).otherwise(near(x, x["start"] - last["secret"])).alias("secret"),
            F.when(x["start"] < last["strong"], 1).otherwise(0).alias("covered"),
        )
        return now, marked

    def back(last: Column, x: Column) -> tuple[Column, Column]:
        scope_end = x["kind"] == -1
        now = F.struct(
            F.when(scope_end, -none).when(x["kind"].isin(1, 3), x["start"]).otherwise(last["identifier"]).alias("identifier"),
            F.when(scope_end, -none).when(x["kind"].isin(0, 2, 5), x["start"]).otherwise(last["secret"]).alias("secret"),
            last["strong"].alias("strong"),
        )
        marked = F.struct(
            x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"),
            F.greatest(x["identified"], near(x, last["identifier"] - x["end"])).alias("identified"),
            F.greatest(x["secret"], near(x, last["secret"] - x["end"])).alias("secret"),
            x["covered"].alias("covered"),
        )
        return now, marked

    beyond = F.struct(F.lit(-none).alias("identifier"), F.lit(-none).alias("secret"), F.lit(-1).alias("strong"))
    marked = F.reverse(scan(F.reverse(scan(parts, nowhere, state, MARKED, ahead)), beyond, state, MARKED, back))
    kept = F.filter(
        marked,
        lambda x: x["kind"].between(0, STRONG - 1)
        | ((x["kind"] >= STRONG) & (x["covered"] == 0) & (x["identified"] == 1) & (x["secret"] == 1)),
    )
    return F.transform(kept, lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))


def unused(docs: DataFrame, name: str) -> str:
    """A column name that begins like ``name`` and that ``docs`` doesn't have."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def find_credentials(
    docs: DataFrame, text_col: str = "text", spans_col: str = "credentials", reach: int = 200
) -> DataFrame:
    """``docs`` with an array of (start, kind, end) of what is found in each whole text.

    ``kind`` numbers ``KINDS``; places count characters and the end is exclusive. Null and empty
    texts have no spans. All rows and other columns stay; ``spans_col`` replaces a column of
    that name.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lowered, weak = unused(docs, "_low"), unused(docs, "_weak")
    low = F.col(lowered)
    strong = [
        places(text, ASSIGNED, lambda m: F.when(F.length(F.regexp_extract(m, ASSIGNED, 2)) >= 8, 0), has_any(low, SECRET_WORDS)),
        places(text, ACCESS_KEY, lambda m: F.when(F.length(m) >= 16, 1), text.contains("AKIA")),
        places(text, HEXADECIMAL, lambda m: F.lit(2), text.rlike(HEXADECIMAL)),
    ]
    found = docs.withColumn(lowered, F.lower(text))
    found = found.withColumns(
        {spans_col: F.concat(*strong), weak: places(text, WEAK, weak_kind, has_any(low, IDENTIFIER_WORDS))}
    )
    ends = places(text, SCOPE_END, lambda m: F.lit(-1), F.size(weak) > 0)
    found = found.withColumn(spans_col, F.array_sort(F.concat(spans_col, weak, ends))).drop(lowered, weak)
    linked = F.when(
        F.exists(spans_col, lambda x: x["kind"] >= STRONG), link_parts(F.col(spans_col), reach)
    ).otherwise(F.col(spans_col))
    return found.withColumn(spans_col, linked)


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def redact_credentials(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]", reach: int = 200) -> DataFrame:
    """``docs`` with everything found in the text replaced by ``mark``; other texts, null ones
    too, stay as they are."""
    spans = unused(docs, "_spans")
    found = find_credentials(docs, text_col, spans, reach)
    text = F.col(text_col)
    kept = scan(
        F.col(spans), F.lit(0), "int", "string",
        lambda at, s: (
            F.greatest(at, s["end"]),
            F.when(s["start"] >= at, F.concat(F.substring(text, at + 1, s["start"] - at), F.lit(mark))).otherwise(""),
        ),
    )
    tail = F.substring(text, F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length(text))
    return found.withColumn(
        text_col, F.when(F.size(spans) > 0, F.concat(F.array_join(kept, ""), tail)).otherwise(text)
    ).drop(spans)
