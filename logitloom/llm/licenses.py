"""Licence notice detection using a positional index of rare words.

The first pass computes the document frequency of each template word. The highest-IDF words in each template
become its *anchors*: just enough that a text containing none of them cannot reach the template's coverage.
The index maps each anchor to its templates and its offsets within them.

The second pass looks up the anchors in each text. A hit at position p with offset o gives a candidate match
starting at p - o. Each candidate is verified by intersecting the template's other postings with the text by relative
position and checking its key phrases. Texts are never shuffled, and the index size depends only on the templates.
"""

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logitloom.functions.arrays import nested_literal, bind_once
from logitloom.functions.numbers import int_div
from logitloom.llm.columns import null_to_empty
from logitloom.llm.frames import (
    require,
    repartition_small_input,
    unnest_columns,
    nest_columns,
)
from logitloom.llm.license_templates import TEMPLATES, LicenseTemplate

# Matches runs of digits, lowercase ASCII letters and non-ASCII characters.
_WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"

# The only non-ASCII character that lowercases to an ASCII letter, and its replacement.
_KELVIN = "\N{KELVIN SIGN}"
_NOT_K = "\N{REPLACEMENT CHARACTER}"

# Sentinel key for the total document count. It cannot collide with a real word.
_WILDCARD = ""

_ROUNDING_TOLERANCE = 1e-9


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    text: str = "text",
) -> DataFrame:
    """Add ``n_words`` and ``notices``, an array of ``word, label, score`` matches ordered by position.

    ``word`` is the zero-based start position of the match, and ``score`` is the fraction of the template's IDF weight
    that matched. Case and ASCII punctuation are ignored. Matches at the same position are all kept, sorted by label.

    Null or empty texts have no words and no notices. Texts are never truncated. Each input row produces one output
    row, so duplicates are preserved and empty input gives empty output. Other columns pass through, including nulls;
    a column with the same name as an output column is overwritten.
    """
    require(bool(templates), "there must be a template")
    for template in templates:
        is_valid = (
            bool(_tokenize(template.text))
            and 0 < template.coverage <= 1
            and template.slack >= 0
        )
        require(
            is_valid,
            f"{template.label} needs words, a coverage in (0, 1] and a slack of at least 0",
        )
    lowercase_text = F.lower(
        F.replace(null_to_empty(text), F.lit(_KELVIN), F.lit(_NOT_K))
    )
    tokenized_df = nest_columns(
        repartition_small_input(documents),
        words=F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0),
    )
    idf = _compute_idf(
        tokenized_df,
        sorted({word for template in templates for word in _tokenize(template.text)}),
    )
    output_columns = {
        "n_words": F.size("words").cast("long"),
        "notices": _find_notices(F.col("words"), templates, idf),
    }
    return unnest_columns(tokenized_df.withColumns(output_columns), *output_columns)


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.replace(_KELVIN, _NOT_K).lower())


def _compute_idf(tokenized_df: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Compute the IDF of each template word over all documents, collecting at most one row per word."""
    present_words = F.array_append(
        F.array_intersect("words", nested_literal(vocabulary, "array<string>")),
        _WILDCARD,
    )
    doc_freqs = dict(
        tokenized_df.select(F.explode(present_words).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: math.log1p(
            (doc_freqs.get(_WILDCARD, 0) + 1) / (doc_freqs.get(word, 0) + 1)
        )
        for word in vocabulary
    }


def _anchor_offsets(template: LicenseTemplate, idf: Mapping[str, float]) -> list[int]:
    """Select word offsets by descending IDF until the remaining weight is below the coverage threshold."""
    weights = [idf[word] for word in _tokenize(template.text)]
    remaining_weight = sum(weights)
    required_weight = (template.coverage - 2 * _ROUNDING_TOLERANCE) * sum(weights)
    offsets = []
    for offset in sorted(range(len(weights)), key=lambda offset: -weights[offset]):
        if remaining_weight >= required_weight:
            offsets.append(offset)
            remaining_weight -= weights[offset]
    return offsets


def _find_candidates(
    words: Column, templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> Column:
    """Return the distinct candidates from anchor hits, encoded as ``start * len(templates) + template_index``."""
    postings = defaultdict(list)
    for template_index, template in enumerate(templates):
        template_words = _tokenize(template.text)
        for offset in _anchor_offsets(template, idf):
            postings[template_words[offset]].append(
                template_index - offset * len(templates)
            )
    anchor_index = nested_literal(postings, "map<string,array<bigint>>")

    def get_candidates(position: Column) -> Column:
        return F.transform(
            anchor_index[words[position]],
            lambda posting: position.cast("long") * len(templates) + posting,
        )

    hit_positions = F.array_compact(
        F.transform(
            words, lambda word, position: F.when(word.isin(*postings), position)
        )
    )
    return F.array_distinct(F.flatten(F.transform(hit_positions, get_candidates)))


def _find_notices(
    words: Column, templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> Column:
    template_array = nested_literal(
        [_template_to_dict(template, idf) for template in templates],
        "array<struct<label:string,words:array<string>,weights:array<double>,phrases:array<string>,"
        "coverage:double,slack:int>>",
    )

    def verify_candidate(candidate: Column) -> Column:
        template_index = F.pmod(candidate, F.lit(len(templates))).cast("int")
        start = int_div(candidate - template_index, len(templates)).cast("int")
        return bind_once(
            template_array[template_index],
            lambda template: _match_template(words, template, start),
        )

    matches = F.sort_array(
        F.array_compact(
            F.transform(_find_candidates(words, templates, idf), verify_candidate)
        )
    )
    notices = F.transform(
        bind_once(matches, _deduplicate_matches),
        lambda match: F.struct(
            *(match[name].alias(name) for name in ("word", "label", "score"))
        ),
    )
    return F.sort_array(notices)


def _template_to_dict(template: LicenseTemplate, idf: Mapping[str, float]) -> dict:
    template_words = _tokenize(template.text)
    total_weight = sum(idf[word] for word in template_words)
    return {
        "label": template.label,
        "words": template_words,
        "weights": [idf[word] / total_weight for word in template_words],
        "phrases": [
            f" {' '.join(_tokenize(phrase))} " for phrase in template.key_phrases
        ],
        "coverage": template.coverage,
        "slack": template.slack,
    }


def _match_template(words: Column, template: Column, start: Column) -> Column:
    """Return the template's match at position ``start``, or null if it does not match."""

    def slice_with_slack(position: Column, length: Column | int) -> Column:
        slice_start = F.greatest(position - template["slack"], F.lit(0))
        return F.slice(
            words,
            slice_start + 1,
            F.greatest(position + length + template["slack"] - slice_start, F.lit(0)),
        )

    def get_matched_weight(word: Column, offset: Column) -> Column:
        return F.when(
            F.array_contains(slice_with_slack(start + offset, 1), word),
            template["weights"][offset],
        ).otherwise(0.0)

    passage = F.concat(
        F.lit(" "),
        F.array_join(slice_with_slack(start, F.size(template["words"])), " "),
        F.lit(" "),
    )
    has_phrases = F.forall(
        template["phrases"], lambda phrase: F.contains(passage, phrase)
    )

    def build_match(score: Column) -> Column:
        match = F.struct(
            template["label"].alias("label"),
            F.greatest(start, F.lit(0)).cast("long").alias("word"),
            F.round(score, 9).alias("score"),
            template["slack"].alias("slack"),
        )
        return F.when(
            (score >= template["coverage"] - _ROUNDING_TOLERANCE) & has_phrases, match
        )

    weights = F.transform(template["words"], get_matched_weight)
    return F.aggregate(
        weights, F.lit(0.0), lambda acc, weight: acc + weight, build_match
    )


def _deduplicate_matches(matches: Column) -> Column:
    """Keep the first of nearby same-label matches, which anchors on either side of an inserted word can produce."""

    def is_distinct(match: Column, index: Column) -> Column:
        previous = F.get(matches, index - 1)
        return (
            previous.isNull()
            | (previous["label"] != match["label"])
            | (match["word"] - previous["word"] > match["slack"])
        )

    return F.filter(matches, is_distinct)
