"""Detect licence texts and notices using the Dice coefficient of their word bigrams.

The scan is a single projection of built-in Spark functions, with no Python UDFs, joins or shuffles.
"""

import json
import math
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_min,
    array_sort,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    flatten,
    from_json,
    get,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from countinghouse.llm.licence_templates import TEMPLATES
from countinghouse.llm.tasks import column

# Splits text into segments at line and sentence boundaries. A run is any sequence of consecutive
# segments.
SEGMENT_DELIMITER_PATTERN = r"\n|(?<=[.!?])\s"

_TEMPLATE_TYPE = (
    "array<struct<licence: string, bigrams: array<string>, fewest: int, most: int>>"
)
# `known` holds the run's bigrams that occur in a template, and `others` holds the rest. `grew` is
# true if the last segment added a known bigram.
_RUNS_TYPE = (
    "array<struct<first: int, last: int, known: array<string>, others: array<string>, "
    "grew: boolean>>"
)
# `misfit` is the size of the symmetric difference between the run's and the template's bigrams,
# minus the size of their intersection. Lower is better.
_MATCHES_TYPE = (
    "array<struct<misfit: int, negated_dice: double, licence: string, pieces: int, first: int, "
    "template: int>>"
)


def scan_licences(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    percent: int = 80,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and the licences detected in ``text`` for each row.

    ``templates`` holds (licence, template text) pairs. Matching ignores case, punctuation, comment
    markers, whitespace and the spelling of "licence". Any run of consecutive lines or sentences
    matches the template with the highest Dice coefficient, provided the score is at least
    ``percent``. ``licences`` is the sorted list of matched licences, excluding those that match
    only as a subset or variant of a more complete overlapping match, such as BSD-2-Clause within
    BSD-3-Clause. ``licence`` and ``dice`` hold the closest match, with ties broken by name.

    Null, empty and unlicensed texts produce an empty list and nulls. Texts are never truncated and
    duplicate rows are preserved. Output columns replace ``keep`` columns of the same name.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}")
    compiled = [
        _compile_template(licence, text, percent) for licence, text in templates
    ]
    all_templates = _json_literal(compiled, _TEMPLATE_TYPE)
    all_bigrams = _json_literal(
        sorted({bigram for t in compiled for bigram in t["bigrams"]})
    )
    prefilter_words = _json_literal(_select_prefilter_words(compiled))

    def match_templates(known_bigrams: Column) -> Column:
        def is_candidate(template: Column) -> Column:
            shared_count = size(array_intersect(known_bigrams, template.bigrams))
            return (size(known_bigrams) >= template.fewest) & (
                shared_count >= template.fewest
            )

        def detect_licences(candidates: Column) -> Column:
            segments = _pieces(col("text"), known_bigrams)
            matches = _evaluate_once(
                segments, lambda segs: _find_matching_runs(segs, candidates, percent)
            )
            return when(
                size(candidates) > 0, _evaluate_once(matches, _resolve_licences)
            )

        return _evaluate_once(F.filter(all_templates, is_candidate), detect_licences)

    def prefilter_and_match(words: Column) -> Column:
        known_bigrams = array_intersect(_word_bigrams(words), all_bigrams)
        return when(
            arrays_overlap(words, prefilter_words),
            _evaluate_once(known_bigrams, match_templates),
        )

    best_match = get("matches", 0)
    licence_names = array_sort(array_distinct(col("matches").licence))
    output_columns = {
        "licence": best_match.licence,
        "dice": -best_match.negated_dice,
        "licences": coalesce(licence_names, array()),
    }
    passthrough = struct(
        *(column(name) for name in keep if name.lower() not in output_columns)
    )
    detected = _evaluate_once(_tokenize(col("text")), prefilter_and_match)
    scanned = docs.select(passthrough.alias("kept"), detected.alias("matches"))
    return scanned.select(
        "kept.*", *(value.alias(name) for name, value in output_columns.items())
    )


def _compile_template(licence: str, template_text: str, percent: int) -> dict:
    """Return a template's bigrams and the minimum and maximum bigram counts of a matching run."""
    words = re.findall(r"[^\W_]+", template_text.lower().replace("licenc", "licens"))
    bigrams = sorted(set(map(" ".join, pairwise(words))))
    if not bigrams:
        raise ValueError(f"The template of {licence} needs two words at least")
    return {
        "licence": licence,
        "bigrams": bigrams,
        "fewest": math.ceil(len(bigrams) * percent / (200 - percent)),
        "most": len(bigrams) * (200 - percent) // percent,
    }


def _select_prefilter_words(templates: list[dict]) -> list[str]:
    """Select keywords such that every match contains at least one, so most texts can be skipped.

    A match shares at least ``fewest`` of a template's bigrams. Words are added longest first, using
    length as a proxy for rarity, until the bigrams without a keyword are too few to form a match.
    """
    keywords = set()
    for template in sorted(templates, key=lambda template: template["fewest"]):
        uncovered = [bigram.split() for bigram in template["bigrams"]]
        while (
            len(uncovered := [pair for pair in uncovered if keywords.isdisjoint(pair)])
            >= template["fewest"]
        ):
            keywords.add(max((word for pair in uncovered for word in pair), key=len))
    return sorted(keywords)


def _json_literal(values: list, schema: str = "array<string>") -> Column:
    return from_json(lit(json.dumps(values)), schema)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _tokenize(text: Column) -> Column:
    normalized = replace(lower(text), lit("licenc"), lit("licens"))
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)


def _word_bigrams(words: Column) -> Column:
    count = size(words) - 1
    left_words = F.slice(words, 1, count)
    right_words = F.slice(words, 2, count)
    return zip_with(left_words, right_words, lambda a, b: concat_ws(" ", a, b))


def _pieces(text: Column, known_bigrams: Column) -> Column:
    """Split the text into segments and build two single-segment runs for each one that has words.

    ``alone`` covers only the segment, while ``joined`` also includes the preceding word.
    """

    def build_run(words: Column, index: Column) -> Column:
        def classify_bigrams(bigrams: Column) -> Column:
            parts = array_intersect(bigrams, known_bigrams), array_except(
                bigrams, known_bigrams
            )
            return _make_run_struct(index, index, *parts, lit(True))

        return _evaluate_once(_word_bigrams(words), classify_bigrams)

    def build_segment_runs(segments: Column) -> Column:
        def build_run_pair(words: Column, index: Column) -> Column:
            previous_word = coalesce(F.slice(get(segments, index - 1), -1, 1), array())
            alone = build_run(words, index)
            joined = build_run(concat(previous_word, words), index)
            return struct(alone.alias("alone"), joined.alias("joined"))

        return transform(segments, build_run_pair)

    tokenized = transform(split(text, SEGMENT_DELIMITER_PATTERN), _tokenize)
    return _evaluate_once(
        F.filter(tokenized, lambda words: size(words) > 0), build_segment_runs
    )


def _make_run_struct(*fields: Column) -> Column:
    names = "first", "last", "known", "others", "grew"
    return struct(*(field.alias(name) for field, name in zip(fields, names)))


def _count_run_bigrams(run: Column) -> Column:
    return size(run.known) + size(run.others)


def _find_matching_runs(segments: Column, templates: Column, percent: int) -> Column:
    """Return the matching runs, best fit first, using a single pass that tracks candidate runs.

    Spark copies an aggregate's state at every step, so the ``shared`` bigrams are added afterwards.
    """

    def should_score(run: Column) -> Column:
        known_count = size(run.known)
        return (
            run.grew
            & (known_count > 0)
            & (known_count * (200 - percent) >= _count_run_bigrams(run) * percent)
        )

    def collect_matches(state: Column) -> Column:
        closest = transform(
            F.filter(state.runs, should_score),
            lambda r: _match_closest_template(r, templates),
        )
        return concat(
            state.found, F.filter(closest, lambda m: -m.negated_dice >= percent / 100)
        )

    def update_state(state: Column, segment: Column) -> Column:
        runs = _extend_runs(state.runs, segment, templates)
        return struct(runs.alias("runs"), collect_matches(state).alias("found"))

    def add_shared_bigrams(match: Column) -> Column:
        tail_bigrams = flatten(
            F.slice(segments, match.first + 2, match.pieces - 1).joined.known
        )
        known_bigrams = concat(get(segments, match.first).alone.known, tail_bigrams)
        shared_bigrams = array_intersect(
            known_bigrams, get(templates, match.template).bigrams
        )
        return match.withField("shared", shared_bigrams)

    runs = array().cast(_RUNS_TYPE)
    matches = array().cast(_MATCHES_TYPE)
    initial_state = struct(runs.alias("runs"), matches.alias("found"))
    return transform(
        sort_array(aggregate(segments, initial_state, update_state, collect_matches)),
        add_shared_bigrams,
    )


def _extend_runs(runs: Column, segment: Column, templates: Column) -> Column:
    """Return the candidate runs that end at ``segment``, longest first.

    A run is pruned once the size bound rules out a match, or when the next shorter run has the
    same known bigrams and will therefore always score at least as well against every template.
    """

    def extend(run: Column) -> Column:
        known = array_union(run.known, segment.joined.known)
        others = array_union(run.others, segment.joined.others)
        has_new_bigram = exists(
            segment.joined.known, lambda bigram: ~array_contains(run.known, bigram)
        )
        return _make_run_struct(
            run.first, segment.joined.last, known, others, has_new_bigram
        )

    def fits_any_template(run: Column) -> Column:
        def is_within_size_bound(template: Column) -> Column:
            max_unmatched = template.most - size(template.bigrams)
            return (_count_run_bigrams(run) <= template.most) & (
                size(run.others) <= max_unmatched
            )

        return exists(templates, is_within_size_bound)

    def prune(extended_runs: Column) -> Column:
        def should_keep(run: Column, index: Column) -> Column:
            is_redundant = size(run.known).eqNullSafe(
                size(get(extended_runs, index + 1).known)
            )
            return ~is_redundant & fits_any_template(run)

        return F.filter(extended_runs, should_keep)

    return _evaluate_once(concat(transform(runs, extend), array(segment.alone)), prune)


def _match_closest_template(run: Column, templates: Column) -> Column:
    """Return the run's highest-scoring match among the templates whose size bounds it meets."""

    def score_template(template: Column, index: Column) -> Column:
        def build_match(shared_count: Column) -> Column:
            total_count = _count_run_bigrams(run) + size(template.bigrams)
            return struct(
                (total_count - 3 * shared_count).alias("misfit"),
                (-2 * shared_count / total_count).alias("negated_dice"),
                template.licence.alias("licence"),
                (run.last - run.first + 1).alias("pieces"),
                run.first.alias("first"),
                index.alias("template"),
            )

        shared_count = size(array_intersect(run.known, template.bigrams))
        return when(
            _count_run_bigrams(run).between(template.fewest, template.most),
            _evaluate_once(shared_count, build_match),
        )

    def add_sort_key(match: Column) -> Column:
        return struct(match.negated_dice, match.licence, match.alias("match"))

    return array_min(
        transform(array_compact(transform(templates, score_template)), add_sort_key)
    ).match


def _resolve_licences(matches: Column) -> Column:
    """Return the negated Dice coefficient and name of each detected licence, closest first.

    Matches are selected greedily, best fit first. A match is suppressed if it overlaps an already
    selected match that covers more than half of its shared bigrams.
    """

    def select_match(selected: Column, index: Column) -> Column:
        def is_covered_by(selected_index: Column) -> Column:
            match = get(matches, index)
            other = get(matches, selected_index)
            return (
                (other.first < match.first + match.pieces)
                & (match.first < other.first + other.pieces)
                & (
                    2 * size(array_intersect(other.shared, match.shared))
                    > size(match.shared)
                )
            )

        return when(exists(selected, is_covered_by), selected).otherwise(
            concat(selected, array(index))
        )

    def get_best_score(name: Column) -> Column:
        licence_matches = F.filter(matches, lambda match: match.licence == name)
        return struct(
            array_min(licence_matches.negated_dice).alias("negated_dice"),
            name.alias("licence"),
        )

    indices = transform(matches, lambda _, index: index)
    selected = aggregate(indices, array().cast("array<int>"), select_match)
    names = array_distinct(
        transform(selected, lambda index: get(matches, index).licence)
    )
    return sort_array(transform(names, get_best_score))
