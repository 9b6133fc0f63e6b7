"""Secret scanning with a ledger of what has been scanned.

Every text version is addressed by its content hash. A ledger lists, for each
(content, rule, rule version), the spans found; a run scans only pairs that the
ledger lacks, so copies and unchanged history cost nothing, and raising a rule's
version rescans for that rule alone. Findings are joined back to every path
that holds the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``pattern`` is matched left to right without overlap; a match counts if
    its ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1


# An assigned credential, an access key id, a long hexadecimal run. The last two
# patterns carry their least length, as a shorter run cannot hide a longer one.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", "(AKIA[A-Z0-9]{12,})", 1, 16),
    Rule("hex", "([0-9a-f]{32,})", 1, 32),
)


RUN = 300


def spans(text: Column, rule: Rule) -> Column:
    """Array of (start, end) of a rule's matches, in characters, end exclusive.

    The text between matches and the matches themselves alternate, so their
    lengths add up to the positions. They are added up in runs of RUN matches, since
    every step copies its list.
    """
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))
    none = F.array().cast("array<struct<start:int,end:int,ok:boolean>>")

    def step(done: Column, part: Column) -> Column:
        begin = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + F.length(part["gap"])
        return F.when(part["whole"].isNull(), done).otherwise(F.concat(done, F.array(F.struct(
            begin.alias("start"), (begin + F.length(part["whole"])).alias("end"),
            (F.length(part["value"]) >= rule.least).alias("ok")))))

    def located(parts: Column) -> Column:
        def run(done: Column, first: Column) -> Column:
            base = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0))
            own = F.aggregate(F.slice(parts, first, RUN), none, step)
            return F.concat(done, F.transform(own, lambda s: F.struct((s["start"] + base).alias("start"), (s["end"] + base).alias("end"), s["ok"].alias("ok"))))

        return F.aggregate(F.sequence(F.lit(1), F.size(parts), F.lit(RUN)), none, run)

    # As an element of a list the parts are found once, not again in every run.
    whole_text = F.get(F.transform(F.array(parts), located), F.lit(0))
    found = F.filter(whole_text, lambda s: s["ok"])
    return F.when(text.rlike(rule.pattern), F.transform(found, lambda s: F.struct(s["start"], s["end"])))


def content_address(text: Column) -> Column:
    """SHA-256 of the text; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
                text: str = "text", path: str = "doc_id") -> DataFrame:
    """New ledger rows (content, rule, version, found) for what ``ledger`` lacks.

    ``versions`` holds content (see content_address), text and path. A scanned
    pair without findings has a row with an empty list, so it is not scanned
    again. Append the result to the ledger.
    """
    due = versions.groupBy("content").agg(F.min(path).alias("__path"))
    keys = {r: f"{r.kind}@{r.version}" for r in rules}
    if ledger is None:
        due = due.withColumn("__rules", F.array(*map(F.lit, keys.values())))
    else:
        done = ledger.groupBy("content").agg(F.collect_set(F.concat(F.col("rule"), F.lit("@"), F.col("version").cast("string"))).alias("__done"))
        due = (due.join(done, "content", "left")
               .withColumn("__rules", F.array_except(F.array(*map(F.lit, keys.values())), F.coalesce("__done", F.array().cast("array<string>"))))
               .where(F.size("__rules") > 0).drop("__done"))
    # One path stands for each content; a path that lists it twice yields equal rows.
    one = versions.select("content", F.col(path).alias("__own"), F.coalesce(text, F.lit("")).alias("__text"))
    one = one.join(due, (one.content == due.content) & F.col("__own").eqNullSafe(F.col("__path"))).select(one.content, "__text", "__rules")
    empty = F.array().cast("array<struct<start:int,end:int>>")
    results = [F.when(F.array_contains("__rules", key), F.struct(F.lit(r.kind).alias("rule"), F.lit(r.version).alias("version"),
                                                                F.coalesce(spans(F.col("__text"), r), empty).alias("found")))
               for r, key in keys.items()]
    scanned = one.select("content", F.explode(F.filter(F.array(*results), lambda r: r.isNotNull())).alias("r"))
    return scanned.select("content", "r.*").distinct()


def findings_by_path(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES, path: str = "doc_id") -> DataFrame:
    """One row per row of ``versions``: path, and for each current rule the array
    of spans its content has (column named as the rule's kind)."""
    found = [F.flatten(F.collect_list(F.when((F.col("rule") == r.kind) & (F.col("version") == r.version), F.col("found")))).alias(r.kind)
             for r in rules]
    by_content = ledger.where(F.size("found") > 0).groupBy("content").agg(*found)
    empty = F.array().cast("array<struct<start:int,end:int>>")
    return (versions.select(path, "content").join(by_content, "content", "left")
            .select(path, *[F.coalesce(r.kind, empty).alias(r.kind) for r in rules]))


def span_list(rules: tuple[Rule, ...] = RULES) -> Column:
    """kind:start:end of all spans, by start and then in the rules' order, joined by commas."""
    def tagged(place: int, kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("place"), s["end"].alias("end"),
                                                    F.lit(kind).alias("kind")))

    every = F.array_sort(F.concat(*[tagged(k, r.kind) for k, r in enumerate(rules)]))
    return F.array_join(F.transform(every, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
