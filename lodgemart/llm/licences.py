"""Detect each file's licence from its own notice or the nearest licence file up the directory tree.

Whole licence files and passages that mention licensing are compared with templates by the cosine
similarity of sparse TF-IDF vectors, computed as a join on terms. Licences are then propagated down
the directory tree by joining each directory's ancestors to the directories with a licence file.
For all other files, only the extracted passages are shuffled, not the full text.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.llm.arrays import let
from lodgemart.llm.licence_templates import FULL_TEXTS, PROPRIETARY, TEMPLATES
from lodgemart.operators.joins import lookup_join
from lodgemart.operators.rows import with_column_computed_once
from lodgemart.sinks.scratch import materialize

_FILE_KEY = ["path_key", "text_hash"]
_LICENCE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying)([._-][^/]*)?$"
# A notice must contain one of these keywords. The substrings are a much cheaper prefilter.
_KEYWORD_PATTERN = (
    "(?i)licen[cs]|rights reserved|permission (is|to)|redistribut|unencumbered|public domain"
    "|creative commons"
)
_KEYWORD_SUBSTRINGS = [
    "icen",
    "eserved",
    "ermission",
    "edistribut",
    "nencumbered",
    "omain",
    "ommons",
]
_SENTENCE_END_PATTERN = r"\s*\n\s*|(?<=[.!?]) +(?=[A-Z])"
# A passage is a line or sentence with a keyword, plus this many (before, after) it as context.
_CONTEXT_WINDOWS = ((0, 0), (0, 1), (1, 0), (1, 2), (0, 3), (0, 7), (0, 15))
# Sentinel template index (``wording``) for a whole-file match.
_WHOLE_TEXT = -1


def scan_licences(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return the ``licence`` and its provenance for each row of ``doc_id``, ``path`` and ``text``.

    ``declared`` is the licence stated anywhere in the text, with its cosine ``similarity``.
    ``licence`` is the declared licence, falling back to that of the nearest licence file up the
    tree, whose path is ``inherited_from``. A licence grant overrides a bare "all rights reserved"
    in the same text. Ties are broken alphabetically by licence, then path. The templates are
    broadcast and IDF weights come from them alone, so no result depends on unrelated files.

    A licence file is compared as a whole with each licence's full text, or its longest template
    if there is none, and such a match takes precedence over passage matches. A template is
    superseded by a longer one that contains it if the longer one is any passage's best match.

    Null and empty texts declare no licence but can inherit one. Rows with a null path can declare
    but not inherit. Duplicate rows get the same result. Other columns are ignored, and empty input
    returns no rows. Paths are compared without normalisation, using ``/`` as the separator.
    """
    keyed = files.select(
        "doc_id",
        "path",
        F.coalesce("path", F.lit("")).alias("path_key"),
        F.xxhash64("text").alias("text_hash"),
        F.when(F.col("path").rlike(_LICENCE_FILE_PATTERN), F.col("text")).alias(
            "whole"
        ),
        F.when(_may_contain_keyword(), F.col("text")).alias("text"),
    )
    scanned = with_column_computed_once(
        keyed, "units", F.split("text", _SENTENCE_END_PATTERN)
    )
    passages = _extract_passages(templates).alias("passages")
    scanned = materialize(
        scanned.select("doc_id", "path", *_FILE_KEY, "whole", passages)
    )
    declared = materialize(
        _detect_declared_licences(scanned, templates, min_similarity)
    )

    with_directory = scanned.drop("whole", "passages").withColumn(
        "directory", _directory_of("path")
    )
    inherited = materialize(
        _resolve_inherited_licences(
            with_directory.select("directory").distinct(), declared
        )
    )
    with_declared = lookup_join(with_directory, declared, _FILE_KEY, "left")
    return lookup_join(with_declared, inherited, ["directory"], "left").select(
        "doc_id",
        "path",
        "declared",
        "similarity",
        F.coalesce("declared", "above.declared").alias("licence"),
        F.when(F.isnull("declared"), F.col("above.path_key")).alias("inherited_from"),
    )


def closest_templates(
    passages: DataFrame, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the best template ``similarity`` per ``passage`` and ``declared`` licence.

    The input has a ``passage`` id and a ``text``. Each term is weighted by
    (1 + ln count) * ln((1 + licences) / licences that use it). An out-of-vocabulary term is treated
    as if half of the licences used it, since it does not discriminate between them.
    """
    similarities = _compute_cosine_similarities(passages, templates)
    return similarities.groupBy("passage", "declared").agg(
        F.max("similarity").alias("similarity")
    )


def _detect_declared_licences(
    scanned: DataFrame, templates: Mapping[str, Sequence[str]], min_similarity: float
) -> DataFrame:
    """Return the ``declared`` licence of each file whose ``whole`` text or ``passages`` match."""

    def find_best_matches(
        text: Column, similarity_fn: Callable, candidates: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        texts = scanned.select(*_FILE_KEY, text.alias("text")).dropna(subset="text")
        texts = texts.withColumn("passage", F.xxhash64("text"))
        similarities = similarity_fn(
            texts.select("passage", "text").distinct(), candidates
        )
        extra_columns = similarities.drop("passage", "declared").columns
        best_matches = (
            similarities.filter(F.col("similarity") >= min_similarity)
            .groupBy("passage")
            .agg(F.min(_match_sort_key(*extra_columns)).alias("best"))
            .select(
                "passage", *(f"best.{name}" for name in ("declared", *extra_columns))
            )
        )
        return lookup_join(texts.drop("text"), materialize(best_matches), ["passage"])

    def is_not_superseded(match: Column) -> Column:
        superseded = F.lit(False)
        for inner_id, outer_id in _find_nested_templates(templates):
            superseded |= (match["wording"] == inner_id) & F.array_contains(
                "found.wording", outer_id
            )
        return ~superseded

    full_texts = {
        name: [FULL_TEXTS.get(name, max(texts, key=len))]
        for name, texts in templates.items()
    }
    file_matches = find_best_matches(
        F.col("whole"), closest_templates, full_texts
    ).withColumn("wording", F.lit(_WHOLE_TEXT))
    sort_key = _match_sort_key(
        "similarity", "wording", later=F.col("wording") != _WHOLE_TEXT
    )
    return (
        find_best_matches(
            F.explode("passages"), _compute_cosine_similarities, templates
        )
        .unionByName(file_matches)
        .groupBy(*_FILE_KEY, "declared", "wording")
        .agg(F.max("similarity").alias("similarity"))
        .groupBy(*_FILE_KEY)
        .agg(F.collect_list(sort_key).alias("found"))
        .withColumn("best", F.array_min(F.filter("found", is_not_superseded)))
        .select(*_FILE_KEY, "best.declared", "best.similarity")
    )


def _flatten_templates(templates: Mapping[str, Sequence[str]]) -> list[tuple[str, str]]:
    """Return all (licence, template) pairs. The ``wording`` column is an index into this list."""
    return [(name, text) for name, texts in templates.items() for text in texts]


def _find_nested_templates(
    templates: Mapping[str, Sequence[str]],
) -> list[tuple[int, int]]:
    """Return (inner, outer) indices of templates contained in a longer one of another licence."""
    pairs = permutations(enumerate(_flatten_templates(templates)), 2)
    return [
        (inner_id, outer_id)
        for (inner_id, (inner_name, inner_text)), (
            outer_id,
            (outer_name, outer_text),
        ) in pairs
        if inner_name != outer_name
        and inner_text != outer_text
        and inner_text in outer_text
    ]


def _compute_cosine_similarities(
    passages: DataFrame, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    template_rows = [
        (name, template_id, text)
        for template_id, (name, text) in enumerate(_flatten_templates(templates))
    ]
    templates_df = passages.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*(F.struct(*map(F.lit, row)) for row in template_rows)))
    )
    template_terms = _term_counts(templates_df.toDF("declared", "wording", "text"))
    idf = F.log((1 + len(templates)) / F.count_distinct("declared"))
    idf_by_term = materialize(
        template_terms.groupBy("term").agg(idf.alias("rarity")).coalesce(1)
    )

    def build_unit_vectors(counts: DataFrame, *keys: str) -> DataFrame:
        weight = (1 + F.log("count")) * F.coalesce("rarity", F.log(F.lit(2.0)))
        return (
            counts.join(F.broadcast(idf_by_term), "term", "left")
            .groupBy(*keys)
            .agg(
                F.sqrt(F.sum(weight**2)).alias("norm"),
                F.collect_list(F.struct("term", weight.alias("weight"))).alias(
                    "vector"
                ),
            )
            .select(*keys, "norm", F.inline("vector"))
            .select(*keys, "term", (F.col("weight") / F.col("norm")).alias("weight"))
        )

    template_vectors = build_unit_vectors(
        template_terms, "declared", "wording"
    ).withColumnRenamed("weight", "theirs")
    return (
        build_unit_vectors(_term_counts(passages), "passage")
        .join(F.broadcast(template_vectors), "term")
        .groupBy("passage", "declared", "wording")
        .agg(F.round(F.sum(F.col("weight") * F.col("theirs")), 6).alias("similarity"))
    )


def _may_contain_keyword() -> Column:
    substrings = [*_KEYWORD_SUBSTRINGS, *map(str.upper, _KEYWORD_SUBSTRINGS)]
    return F.greatest(*(F.col("text").contains(substring) for substring in substrings))


def _extract_passages(templates: Mapping[str, Sequence[str]]) -> Column:
    """Extract the context windows around each line or sentence that contains a keyword.

    One extra passage starts there and has as many words as the longest template, so it covers any
    template in full, however narrowly the text is wrapped.
    """
    max_words = max(
        len(re.findall(r"[^\W\d_]+", text)) for _, text in _flatten_templates(templates)
    )
    leading_words_pattern = F.lit(rf"^(?:\P{{L}}*+\p{{L}}++){{0,{max_words}}}+")

    def extract_at(sentence: Column, index: Column) -> Column:
        spans = (
            F.slice(
                "units", F.greatest(index + 1 - before, F.lit(1)), before + 1 + after
            )
            for before, after in _CONTEXT_WINDOWS
        )
        # Allow for one word per line, alternating with lines of just a comment marker or number.
        lookahead = F.array_join(F.slice("units", index + 1, 2 * max_words), " ")
        word_window = F.regexp_substr(lookahead, leading_words_pattern)
        passages = F.array(*(F.array_join(span, " ") for span in spans), word_window)
        return F.when(sentence.rlike(_KEYWORD_PATTERN), passages).otherwise(F.array())

    return F.array_distinct(F.flatten(F.transform("units", extract_at)))


def _term_counts(passages: DataFrame) -> DataFrame:
    """Count the unigrams and bigrams in each ``text``, normalising versions such as v3.0 to 3."""
    normalised = F.regexp_replace(F.lower("text"), r"(?<=\d)\.0\b|\bv(?=\d)", "")
    normalised = F.replace(normalised, F.lit("licence"), F.lit("license"))

    def append_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
        return F.concat(words, F.array_compact(bigrams))

    terms = let(
        F.regexp_extract_all(normalised, F.lit(r"\d+(?:\.\d+)+|[\p{L}\d]+"), 0),
        append_bigrams,
    )
    exploded = passages.withColumn("term", F.explode(terms)).drop("text")
    return exploded.groupBy(exploded.columns).count()


def _match_sort_key(*extra_columns: str, later: Column | bool = False) -> Column:
    is_proprietary = F.col("declared") == PROPRIETARY
    return F.struct(
        is_proprietary, F.lit(later), -F.col("similarity"), "declared", *extra_columns
    )


def _directory_of(path_column: str) -> Column:
    """Return the path up to and including its last slash, or an empty string at the top level."""
    return F.regexp_extract(path_column, "(?s)^.*/", 0)


def _resolve_inherited_licences(
    directories: DataFrame, declared: DataFrame
) -> DataFrame:
    """Return the nearest licence file's match as ``above`` for each ``directory`` that has one.

    The directory itself and all of its ancestors are searched.
    """
    licensed_dirs = (
        declared.filter(F.col("path_key").rlike(_LICENCE_FILE_PATTERN))
        .groupBy(_directory_of("path_key").alias("ancestor"))
        .agg(F.min(_match_sort_key("path_key")).alias("above"))
    )
    parts = F.regexp_extract_all("directory", F.lit("[^/]*/"), 0)
    depths = F.sequence(F.lit(0), F.size(parts))
    ancestors = F.transform(
        depths, lambda depth: F.array_join(F.slice(parts, 1, depth), "")
    )
    with_ancestors = directories.dropna().withColumn("ancestor", F.explode(ancestors))
    return (
        lookup_join(with_ancestors, licensed_dirs, ["ancestor"])
        .groupBy("directory")
        .agg(F.max_by("above", F.length("ancestor")).alias("above"))
    )
