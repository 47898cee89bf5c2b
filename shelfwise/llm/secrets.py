"""Finding credentials in texts, including those split into several parts.

Strong findings stand alone: an assignment to a secret's name, an access key,
a long hexadecimal string. Weak candidates, such as a bare random-looking
token or an account name, are common in harmless text. They are reported only
where the parts of a whole credential lie together: an identifier, a secret and an
endpoint, of which one has both others within ``SCOPE`` characters.

The parts are linked with an interval join. A text is divided into cells of
``SCOPE`` characters. A part stands in every cell it touches and looks for others
in those within ``SCOPE`` characters of it; parts meet on (document, cell). A cell
can hold only so many parts, whatever the size of the document, so the join grows
with the text. Distances count from the end of one part to the start of the next,
so long parts are linked like short ones.

Positions are code points, ends are exclusive. Null texts count as empty.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import materialize

SCOPE = 300

#: Kind: (pattern, group that carries the value, fewest characters of the value).
STRONG = {
    "assign": (
        r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
WEAK = {
    "identifier": (
        r"""(?i)\b(client_id|account|user_?name|user|login)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]+)""",
        2,
        3,
    ),
    "secret": (r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}", 0, 16),
    "endpoint": (r"""https?://[^\s"'<>]+""", 0, 10),
}
KINDS = [*STRONG, *WEAK]


def _found(text: Column, pattern: str, group: int, least: int, mixed: bool) -> Column:
    """Array of (gap, width, good) per match: characters since the previous
    match, characters of the match, and whether its value qualifies."""
    regex = F.lit(pattern)
    whole = F.regexp_extract_all(text, regex, F.lit(0))
    gaps = F.split(text, pattern, -1)

    def good(value: Column) -> Column:
        long_enough = F.length(value) >= least
        return long_enough & value.rlike("[0-9]") & value.rlike("[A-Za-z]") if mixed else long_enough

    found = F.transform(
        F.arrays_zip(
            F.slice(gaps, 1, F.size(whole)).alias("gap"),
            whole.alias("match"),
            F.regexp_extract_all(text, regex, F.lit(group)).alias("value"),
        ),
        lambda m: F.struct(
            F.length(m["gap"]).alias("gap"), F.length(m["match"]).alias("width"), good(m["value"]).alias("good")
        ),
    )
    return F.when(text.rlike(pattern), found)


def _matches(docs: DataFrame) -> DataFrame:
    """One stored row per document with its matches of each kind, in order."""
    text = F.coalesce("text", F.lit(""))
    found = [_found(text, *rule, kind == "secret").alias(kind) for kind, rule in (STRONG | WEAK).items()]
    scan = docs.select("doc_id", F.xxhash64(text).alias("text_key"), *found)
    return materialize(scan.withColumn("row", F.monotonically_increasing_id()), "secret-matches")


def _spans(matches: DataFrame) -> DataFrame:
    """One row per qualifying match: row, kind, start, end."""
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("found")) for k in KINDS])
    each = (
        matches.where(F.coalesce(*[F.size(k) > 0 for k in KINDS], F.lit(False)))
        .select("row", F.explode(kinds).alias("k"))
        .where("k.found is not null")
        .select("row", "k.kind", F.posexplode("k.found").alias("at", "m"))
    )
    so_far = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("m.gap") + F.col("m.width")).over(so_far)
    return (
        each.select("row", "kind", end.alias("end"), "m.width", "m.good")
        .where("good")
        .select("row", "kind", (F.col("end") - F.col("width")).alias("start"), "end")
    )


def _apart(a: str, b: str) -> Column:
    """The characters between two spans with start and end; below 0 if they overlap."""
    return F.greatest(F.col(f"{b}.start") - F.col(f"{a}.end"), F.col(f"{a}.start") - F.col(f"{b}.end"))


def _near(parts: DataFrame, scope: int) -> DataFrame:
    """Pairs of parts of different roles with at most ``scope`` characters between them.

    ``parts`` has the columns row, role and part (kind, start, end). Rows: row, role,
    part, other_role, other.
    """

    def in_cells(spans: DataFrame, part: str, margin: int, first: str) -> DataFrame:
        low, high = F.floor((F.col(f"{part}.start") - margin) / scope), F.floor((F.col(f"{part}.end") + margin) / scope)
        return spans.select("*", low.alias(first), F.explode(F.sequence(low, high)).alias("cell"))

    others = parts.select("row", F.col("role").alias("other_role"), F.col("part").alias("other"))
    met = in_cells(parts, "part", scope, "low").join(in_cells(others, "other", 0, "other_low"), ["row", "cell"])
    # Two parts may share several cells and are to meet in the first one.
    once = F.col("cell") == F.greatest("low", "other_low")
    return met.where(once & (F.col("role") != F.col("other_role")) & (_apart("part", "other") <= scope)).drop("cell", "low", "other_low")


def _outside(spans: DataFrame, covering: list[str]) -> DataFrame:
    """The spans of other kinds that overlap no span of the covering kinds."""
    covers = F.col("kind").isin(covering)
    forward = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    backward = Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)
    placed = spans.select(
        "*",
        F.max(F.when(covers, F.col("end"))).over(forward).alias("covered_to"),
        F.min(F.when(covers, F.col("start"))).over(backward).alias("covered_from"),
    )
    free = F.coalesce(F.col("covered_to") <= F.col("start"), F.lit(True)) & F.coalesce(
        F.col("covered_from") >= F.col("end"), F.lit(True)
    )
    return placed.where(~covers & free).drop("covered_to", "covered_from")


def linked_parts(spans: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Weak identifiers and secrets of whole credentials.

    A credential is an identifier, a secret and an endpoint, of which one has both
    others within ``scope`` characters; identifier and secret do not overlap. An
    access key also serves as an identifier, and any strong assignment or hexadecimal
    string as a secret. Endpoints only support a finding; they are no secret and are
    not reported.
    """
    usable = spans.where(F.col("kind").isin(*STRONG, "endpoint")).unionByName(_outside(spans, [*STRONG, "endpoint"]))
    role = F.when(F.col("kind") == "access", "identifier").when(F.col("kind").isin("assign", "hex"), "secret").otherwise(F.col("kind"))
    near = materialize(_near(usable.select("row", role.alias("role"), F.struct("kind", "start", "end").alias("part")), scope), "near-parts")
    third = near.select("row", "role", "part", F.col("other_role").alias("third_role"), F.col("other").alias("third"))
    whole = near.join(third, ["row", "role", "part"]).where("other_role < third_role")
    by_role = F.map_from_arrays(F.array("role", "other_role", "third_role"), F.array("part", "other", "third"))
    named = whole.select("row", by_role["identifier"].alias("identifier"), by_role["secret"].alias("secret"))
    parts = named.where(_apart("identifier", "secret") >= 0).select("row", F.explode(F.array("identifier", "secret")).alias("part"))
    return parts.select("row", "part.*").where(F.col("kind").isin(*WEAK)).distinct()


def secret_spans(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_key, spans.

    ``spans`` is an array of (start, rank, kind, end) sorted by start and then
    by the order of ``KINDS``; ``text_key`` is the text's 64-bit hash.
    """
    matches = _matches(docs)
    spans = materialize(_spans(matches), "secret-spans")
    reported = spans.where(F.col("kind").isin(*STRONG)).unionByName(linked_parts(spans, scope))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    by_row = reported.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", rank.alias("rank"), "kind", "end"))).alias("spans")
    )
    none = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")
    return matches.select("row", "doc_id", "text_key").join(by_row, "row", "left").select(
        "doc_id", "text_key", F.coalesce("spans", none).alias("spans")
    )


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]", scope: int = SCOPE) -> DataFrame:
    """The documents with every reported span replaced by ``mask``.

    Documents without secrets stay as they are, ``n_chars`` (where present)
    follows the new text, and overlapping spans share one mask.
    """
    # The documents travel in one column each, so their own columns may have any names.
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    found = secret_spans(docs, scope).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_key"])
    text = F.col("doc.text")
    joined = rows.join(found, F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64(text) == F.col("text_key")), "left")
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))

    def step(done: Column, span: Column) -> Column:
        between = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        more = F.when(span["start"] >= done["at"], F.concat(done["text"], between, F.lit(mask))).otherwise(done["text"])
        return F.struct(more.alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    def rest(done: Column) -> Column:
        return F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.lit(2**31 - 1)))

    is_clean = F.col("spans").isNull()
    changed = {"text": F.when(is_clean, text).otherwise(F.aggregate("spans", start, step, rest))}
    if "n_chars" in docs.columns:
        length = F.length(changed["text"]).cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(is_clean, F.col("doc.n_chars")).otherwise(length)
    return joined.select(*[changed.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns])
