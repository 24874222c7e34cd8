"""Credential detection and redaction using only built-in Spark functions.

A credential often has several parts: an identifier, a secret and an endpoint. Strong candidates are
always reported. A weak candidate, such as a user name, a short password or a host, is reported only
if a complementary part is nearby in the same scope (a paragraph or a `[section]`). Parts are paired
with a binned interval join, so the runtime stays linear even for texts with many candidates.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimworks.functions.columns import any_of, alias_columns
from claimworks.llm.text import let, sanitize_text, row_key
from claimworks.llm.workspace import workspace
from claimworks.sources.storage import checkpoint

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

MAX_GAP = 256
PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class Detector:
    """Regex detector for one kind of credential part.

    Group 1 of `pattern` captures the value and must end where the full match ends. Matches are
    leftmost and non-overlapping; values shorter than `min_length` are filtered out afterwards.
    Optional `hints` are literal substrings used as a prefilter: the regex is skipped for texts
    that contain none of them, so every match must contain at least one.
    """

    kind: str
    role: str | None
    pattern: str
    min_length: int = 1
    is_strong: bool = False
    hints: tuple[str, ...] = ()

    def occurs_in(self, text: Column) -> Column:
        matches = text.rlike(self.pattern)
        return (
            any_of(map(text.contains, self.hints)) & matches if self.hints else matches
        )


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_HINTS = (":", "=")
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        min_length=8,
        is_strong=True,
        hints=_ASSIGNMENT_HINTS,
    ),
    Detector(
        "access", IDENTIFIER, "(AKIA[A-Z0-9]{12,})", is_strong=True, hints=("AKIA",)
    ),
    Detector("hex", SECRET, "([0-9a-f]{32,})", is_strong=True),
    Detector(
        "passphrase",
        SECRET,
        rf"""(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|pin|secret){_ASSIGNMENT}([^\s"',;\[]+)""",
        min_length=4,
        hints=_ASSIGNMENT_HINTS,
    ),
    Detector(
        "opaque",
        SECRET,
        f"(?<!{_KEY_CHARACTER})(?={_KEY_CHARACTER}{{24}})"
        + "".join(
            f"(?={_KEY_CHARACTER}*?{char_class})"
            for char_class in ("[a-z]", "[A-Z]", "[0-9]")
        )
        + f"({_KEY_CHARACTER}+={{0,2}})",
        hints=tuple(string.digits),
    ),
    Detector("url_password", SECRET, r"://[^\s/:@]++:([^\s/@]++)(?=@)", hints=("://",)),
    Detector("url_user", IDENTIFIER, r"://([^\s/:@]++)(?=:[^\s/@]++@)", hints=("://",)),
    Detector(
        "login",
        IDENTIFIER,
        r"(?i)(?<![a-z])(?:user(?:_?name)?|login|uid|(?:user|client|account|key)_?id)"
        rf"{_ASSIGNMENT}([A-Za-z0-9_.@-]+)",
    ),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i)(?:://(?:[^\s/@]++@)?|(?:host(?:name)?|server|endpoint){_ASSIGNMENT}(?![a-z]++://))"
        r"([a-z0-9][a-z0-9.-]*[a-z0-9](?::[0-9]+)?)",
    ),
)

_SCOPE_BREAK = Detector(
    "break", None, r"(\n[\x20\t\r]*+(?:\[[\w\x20.-]++\][\x20\t\r]*+)?)(?=\n)"
)


def find_credentials(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, max_gap: int = MAX_GAP
) -> DataFrame:
    """Return `(doc_id, spans)` per row, with each span's `start`, `end`, `kind` and `role`.

    Offsets are 0-based, end-exclusive and measured in code points. Spans of different kinds may
    overlap. They are sorted by start, then by the order of `detectors`. A secret complements an
    identifier or endpoint within `max_gap` characters. Weak parts inside a strong part are dropped.

    A span covers only the value. Its `match_start` is the start of the detector's full match, so a
    prefix such as `password=` falls between `match_start` and `start`.

    Rows are scanned independently, even with null or duplicate ids. Empty or null text has no
    spans, and an empty input returns no rows.
    """
    spans_df = _find_spans_by_row(docs, detectors, max_gap)
    joined_df = docs.select(row_key(docs).alias("doc")).join(spans_df, "doc", "left")
    return joined_df.select(
        *alias_columns(doc_id="doc.id", spans=F.coalesce("spans", F.array()))
    )


def redact_credentials(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, max_gap: int = MAX_GAP
) -> DataFrame:
    """Replace detected secrets and identifiers with `PLACEHOLDER`, keeping all rows and columns.

    Overlapping or adjacent spans are merged into one placeholder. Endpoints are not redacted. Rows
    without a candidate, including null texts, pass through unchanged and are not shuffled.
    """
    text = sanitize_text("text")
    has_candidate = any_of(
        d.occurs_in(text) for d in detectors if _is_prefilter_detector(d)
    )
    candidates_df = checkpoint(docs.filter(has_candidate))
    keyed_df = candidates_df.select(
        row_key(candidates_df).alias("doc"), F.struct("*").alias("row")
    )
    spans_to_redact = F.filter("spans", lambda span: span["role"] != ENDPOINT)
    redacted_text = F.coalesce(
        _replace_spans(sanitize_text("row.text"), spans_to_redact), "row.text"
    )
    return docs.filter(~has_candidate).union(
        keyed_df.join(
            _find_spans_by_row(candidates_df, detectors, max_gap), "doc", "left"
        )
        .select(F.col("row").withField("text", redacted_text).alias("row"))
        .select("row.*")
    )


def _is_prefilter_detector(detector: Detector) -> bool:
    """Return whether the detector finds strong parts or secrets.

    Every linked pair includes a secret, so a text that matches no such detector has no spans.
    """
    return detector.is_strong or detector.role == SECRET


def _find_spans_by_row(
    docs: DataFrame, detectors: Sequence[Detector], max_gap: int
) -> DataFrame:
    with workspace(docs.sparkSession, "credentials") as materialize:
        parts_df = materialize(_find_candidate_parts(docs, detectors))
        span = F.struct("start", "rank", "end", "kind", "role", "match_start")
        confirmed_df = parts_df.filter("is_strong").unionByName(
            _find_linked_parts(parts_df, max_gap)
        )
        sorted_spans = F.sort_array(F.collect_list(span))
        spans = F.transform(sorted_spans, lambda span: span.dropFields("rank"))
        return checkpoint(confirmed_df.groupBy("doc").agg(spans.alias("spans")))


def _extract_matches(text: Column, detector: Detector, rank: int) -> Column:
    """Return each match's index and the lengths of its value, full match and preceding gap."""
    pattern = F.lit(detector.pattern)
    segments = F.arrays_zip(
        F.split(text, detector.pattern),
        F.regexp_extract_all(text, pattern, 0),
        F.regexp_extract_all(text, pattern, 1),
    )

    def to_match_struct(segment: Column, index: Column) -> Column:
        gap_len, match_len, value_len = (F.length(segment[field]) for field in "012")
        return F.struct(
            *alias_columns(
                rank=F.lit(rank),
                number=index,
                length=value_len,
                whole=match_len,
                gap=gap_len,
            )
        )

    return F.when(
        detector.occurs_in(text), F.transform(segments, to_match_struct)
    ).otherwise(F.array())


def _find_candidate_parts(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return all candidate credential parts with their offsets and scopes."""
    all_detectors = [*detectors, _SCOPE_BREAK]

    def build_match_arrays(is_prefilter: bool) -> list[Column]:
        return [
            _extract_matches(F.col("text"), detector, rank)
            for rank, detector in enumerate(all_detectors)
            if _is_prefilter_detector(detector) == is_prefilter
        ]

    def get_detector_attr(attribute: str) -> Column:
        return F.lit([getattr(detector, attribute) for detector in all_detectors])[
            F.col("rank")
        ]

    matches = let(
        F.concat(*build_match_arrays(is_prefilter=True)),
        lambda hits: F.when(
            F.size(hits) > 0, F.concat(hits, *build_match_arrays(is_prefilter=False))
        ),
    )
    end = F.sum(F.expr("gap + whole")).over(
        Window.partitionBy("doc", "rank").orderBy("number")
    )
    scope = F.count_if(F.isnull("role")).over(
        Window.partitionBy("doc").orderBy("start")
    )
    return (
        docs.select(row_key(docs).alias("doc"), sanitize_text("text").alias("text"))
        .select("doc", F.inline(matches))
        .filter("length IS NOT NULL")
        .distinct()
        .repartition("doc")
        .withColumn("end", end)
        .filter(F.col("length") >= get_detector_attr("min_length"))
        .withColumns(
            {name: get_detector_attr(name) for name in ("kind", "role", "is_strong")}
        )
        .withColumns(
            {"start": F.expr("end - length"), "match_start": F.expr("end - whole")}
        )
        .withColumn("scope", scope)
        .select(
            "doc",
            "scope",
            "match_start",
            "start",
            "end",
            "rank",
            "kind",
            "role",
            "is_strong",
        )
        .filter("role IS NOT NULL")
    )


def _find_linked_parts(parts_df: DataFrame, max_gap: int) -> DataFrame:
    """Return weak parts that have a complementary part nearby and are not inside a strong part."""

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        lower = F.col("start") - margin
        upper = F.col("end") + margin
        bins = F.sequence(
            F.floor(lower / (max_gap + 1)), F.floor(upper / (max_gap + 1))
        )
        return df.withColumn("bin", F.explode(bins))

    neighbours_df = explode_bins(parts_df, 0).select(
        "doc",
        "scope",
        "bin",
        F.struct("start", "end", "role", "is_strong").alias("other"),
    )
    gap = F.expr("greatest(other.start - end, start - other.end)")
    is_complementary = (F.col("role") == SECRET) != (F.col("other.role") == SECRET)
    is_covered = F.expr("other.is_strong AND other.start <= start AND end <= other.end")
    return (
        explode_bins(parts_df.filter("NOT is_strong"), max_gap)
        .join(neighbours_df, ["doc", "scope", "bin"])
        .groupBy(*parts_df.columns)
        .agg(
            (
                F.bool_or(is_complementary & gap.between(0, max_gap))
                & ~F.bool_or(is_covered)
            ).alias("holds")
        )
        .filter("holds")
        .drop("holds")
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace each range covered by `spans` with a placeholder. Return null if there are no spans.

    Starts and ends are sorted independently, so text is uncovered wherever a start is greater than
    the previous end.
    """

    def build_redacted_text(bindings: Column) -> Column:
        characters = bindings["characters"]
        starts = bindings["starts"]

        def get_text_after_span(end: Column, index: Column) -> Column:
            next_start = F.get(starts, index + 1)
            length = F.coalesce(next_start, F.size(characters)) - end
            return F.when(next_start.isNull() | (length > 0), slice_text(end, length))

        def slice_text(start: Column, length: Column) -> Column:
            return F.array_join(
                F.slice(characters, start.cast("int") + 1, length.cast("int")), ""
            )

        remaining_segments = F.transform(bindings["ends"], get_text_after_span)
        return F.concat_ws(
            PLACEHOLDER, slice_text(F.lit(0), starts[0]), remaining_segments
        )

    bindings = F.struct(
        *alias_columns(
            characters=F.split(text, ""),
            starts=spans["start"],
            ends=F.sort_array(spans["end"]),
        )
    )
    return F.when(F.size(spans) > 0, let(bindings, build_redacted_text))
