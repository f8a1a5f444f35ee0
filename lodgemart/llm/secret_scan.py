"""Find and mask credentials in text using only column expressions, with no shuffle.

Three regular expressions detect secrets with a known format. Other long tokens and their subtokens
are scored with the statistical tests in ``randomness``, and the false discovery rate is controlled
per text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.llm.arrays import let, find_match_spans, substrings
from lodgemart.llm.frames import apply_preserving_columns
from lodgemart.llm.randomness import fdr_threshold, infer_alphabet, written_p_value
from lodgemart.operators.rows import with_column_computed_once

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

_ASSIGNMENT_PREFIX = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
_VALUE_CHAR = "[A-Za-z0-9+/_.=-]"
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"
_KEY_CHAR = "[A-Za-z0-9+/_-]"
_CANDIDATE_PATTERN = f"(?<!{_KEY_CHAR}){_KEY_CHAR}{{20,}}={{0,2}}"
# Excludes plain words and numbers: a key mixes letters with digits, or lowercase with uppercase.
_MIXED_CHARS_PATTERN = "[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]"
_SEPARATOR_CHAR = "[+/_-]"
# A word or number between separators, as found in paths and prefixes.
_WORD_PATTERN = "(?:[A-Z]?[a-z]{3,}+|[A-Z]{3,}+|[0-9]{3,}+)(?![A-Za-z0-9=])"
# Candidate keys within a token, delimited by words or by separators outside the key's alphabet.
_SUBTOKEN_PATTERNS = [
    f"(?<![A-Za-z0-9])(?!{_SEPARATOR_CHAR}?{_WORD_PATTERN}){char_class}+?(?={_SEPARATOR_CHAR}{_WORD_PATTERN}|(?!{char_class}))={{0,2}}"
    for char_class in ("[A-Za-z0-9]", "[A-Za-z0-9_-]", "[A-Za-z0-9+/]", _KEY_CHAR)
]


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Add ``secrets``: the ``start``, exclusive ``end`` and ``kind`` of each secret in ``text``.

    ``assign`` is an assignment such as ``password=`` with its value of six or more characters,
    ``access`` is an access key id, and ``hex`` is a run of 24 or more hex digits. ``random`` is any
    other token of 20 or more characters that looks randomly generated, or such a subtoken delimited
    by ``/``, ``+``, ``-`` or ``_``, as in a path or after a prefix. Offsets are zero-based code
    points. Spans of different kinds may overlap; they are sorted by start, then in ``KINDS`` order.

    Null and empty texts have no secrets. Rows are scanned independently, so duplicates get the same
    result, other columns may be null and empty input returns no rows. An existing ``secrets``
    column is replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # An assignment with too short a value still consumes its characters, so filter after matching.
    assignments = find_match_spans(text, f"{_ASSIGNMENT_PREFIX}{_VALUE_CHAR}+")
    matches_by_kind = [
        F.filter(
            assignments,
            lambda match: match["value"].rlike(
                f"^{_ASSIGNMENT_PREFIX}{_VALUE_CHAR}{{6}}"
            ),
        ),
        find_match_spans(text, _ACCESS_KEY_PATTERN),
        find_match_spans(text, _HEX_PATTERN),
        _find_random_tokens(text, false_discovery_rate),
    ]
    ranked = F.concat(
        *(
            _to_ranked_spans(matches, rank)
            for rank, matches in enumerate(matches_by_kind)
        )
    )
    return with_column_computed_once(
        docs, "secrets", let(F.sort_array(ranked), _label_spans)
    )


def mask_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", false_discovery_rate: float = 0.05
) -> DataFrame:
    """Replace each span of ``text`` detected by ``find_secrets`` with ``mask``.

    Null texts stay null. All rows and all other columns are preserved.
    """
    # With starts and ends sorted separately, a gap exists iff the n-th end precedes the next start.
    ends = F.array_prepend(F.sort_array("secrets.end"), 0)
    starts = F.array_append(F.sort_array("secrets.start"), F.length("text"))
    gaps = F.filter(
        F.zip_with(
            ends, starts, lambda gap_start, gap_end: F.array(gap_start, gap_end)
        ),
        lambda gap, i: (gap[0] < gap[1]) | (i == 0) | (i == F.size("secrets")),
    )

    def apply_mask(df: DataFrame) -> DataFrame:
        masked = F.array_join(substrings(F.col("text"), gaps), mask)
        text = F.when(F.size("secrets") > 0, masked).otherwise(F.col("text"))
        return find_secrets(df, false_discovery_rate).withColumn("text", text)

    return apply_preserving_columns(docs, ["secrets"], apply_mask)


def _find_random_tokens(text: Column, fdr: float) -> Column:
    def add_p_value(match: Column) -> Column:
        # Normalise URL-safe base64 symbols so that tokens mixing both variants match an alphabet.
        digits = F.translate(_strip_padding(match), "_-", "+/")
        return match.withField("p", let(digits, written_p_value))

    def filter_significant(matches: Column) -> Column:
        threshold = fdr_threshold(F.transform(matches, lambda match: match["p"]), fdr)
        return let(
            threshold,
            lambda max_p: F.filter(matches, lambda match: match["p"] <= max_p),
        )

    tokens = F.filter(find_match_spans(text, _CANDIDATE_PATTERN), _is_key_candidate)
    candidates = F.flatten(F.transform(tokens, _extract_candidate_spans))
    return let(
        let(F.transform(candidates, add_p_value), filter_significant),
        _merge_overlapping_spans,
    )


def _strip_padding(match: Column) -> Column:
    return F.rtrim(match["value"], F.lit("="))


def _is_key_candidate(match: Column) -> Column:
    return match["value"].rlike(_CANDIDATE_PATTERN) & match["value"].rlike(
        _MIXED_CHARS_PATTERN
    )


def _extract_candidate_spans(token: Column) -> Column:
    """Return a token's distinct candidate key spans, with offsets relative to the full text."""

    def to_absolute_span(subtoken: Column) -> Column:
        bounds = (
            (token["start"] + subtoken[name]).alias(name) for name in ("start", "end")
        )
        return F.struct(*bounds, subtoken["value"].alias("value"))

    full_token = F.filter(
        F.array(token), lambda match: infer_alphabet(_strip_padding(match)).isNotNull()
    )
    subtokens = F.concat(
        *(find_match_spans(token["value"], pattern) for pattern in _SUBTOKEN_PATTERNS)
    )
    spans = F.concat(
        full_token,
        F.transform(F.filter(subtokens, _is_key_candidate), to_absolute_span),
    )
    # Deduplicate by sorting, because ``array_distinct`` takes quadratic time on structs.
    distinct = let(
        F.sort_array(spans),
        lambda ordered: F.filter(
            ordered, lambda span, i: ~span.eqNullSafe(F.get(ordered, i - 1))
        ),
    )
    return F.when(token["value"].rlike(_SEPARATOR_CHAR), distinct).otherwise(
        F.array(token)
    )


def _merge_overlapping_spans(matches: Column) -> Column:
    """Merge overlapping matches and return the ``start`` and ``end`` of each resulting span."""

    def merge_bounds(starts: Column, ends: Column) -> Column:
        return F.zip_with(
            F.filter(starts, lambda start, i: (i == 0) | (start >= F.get(ends, i - 1))),
            F.filter(ends, lambda end, i: F.coalesce(F.get(starts, i + 1), end) >= end),
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    bounds = F.array(F.sort_array(matches["start"]), F.sort_array(matches["end"]))
    return let(bounds, lambda pair: merge_bounds(pair[0], pair[1]))


def _to_ranked_spans(matches: Column, rank: int) -> Column:
    return F.transform(
        matches, lambda match: F.array(match["start"], F.lit(rank), match["end"])
    )


def _label_spans(ordered: Column) -> Column:
    """Label each span with its kind, dropping ``random`` spans contained in the preceding span."""

    def should_keep(span: Column, i: Column) -> Column:
        is_contained = F.coalesce(F.get(ordered, i - 1)[2] >= span[2], F.lit(False))
        return (span[1] < len(PATTERN_KINDS)) | ~is_contained

    return F.transform(
        F.filter(ordered, should_keep),
        lambda span: F.struct(
            span[0].alias("start"),
            span[2].alias("end"),
            F.lit(list(KINDS))[span[1]].alias("kind"),
        ),
    )
