"""Detect licence texts and notices in documents using the Dice coefficient of their word bigrams."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    array_remove,
    col,
    concat,
    concat_ws,
    element_at,
    exists,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyhouse.llm.frames import carried, let, sanitize_text, unpack_carried_columns
from tallyhouse.llm.licence_templates import TEMPLATES, LicenceTemplate
from tallyhouse.plans.frames import with_columns_evaluated_once

# Applied in order to the lower-cased text. Only words, spaces, newlines and the dots between sentences remain.
_NORMALISATION_RULES = (
    (r"licenc(?=e|ing)", "licens"),
    (r"https(?=://)", "http"),
    (r"[^a-z \n.\p{L}\p{N}]+", " "),
    (r"\.(?! )", " "),
)
_TEMPLATE_TYPE = (
    "array<struct<licence: string, family: string, bigrams: array<string>>>"
)


def scan_licences(
    documents: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    text: str = "text",
    carry: Sequence[str] = ("doc_id",),
    min_percent: int = 80,
) -> DataFrame:
    """Return the ``licence``, ``family`` and ``score`` of each document's primary match, plus all its ``matches``.

    Case, punctuation and comment markers are ignored. The text is split into pieces at line and sentence boundaries.
    Candidate passages are each piece, each line and every run of consecutive pieces, including across blank lines. A
    passage matches the template with the highest Dice coefficient, 2 * shared / (passage + template bigrams), if that
    is at least ``min_percent``. Bigrams are compared as multisets, and ties are broken by licence name. A licence
    still matches with a line added or removed, so a run is dropped if it overlaps an accepted match with a larger
    bigram margin over the threshold. Each match has its ``shared`` bigram count and 1-based ``first_line`` and
    ``last_line``; the primary match shares the most. Templates are plan literals, so no shuffle is required.

    Null, empty or unmatched texts get a null licence, family and score and no matches. Long texts are scanned in full.
    Returns one row per input row, including duplicates; empty input gives empty output.
    """
    prepared_templates = _prepare_templates(documents.sparkSession, templates)
    texts = documents.select(carried(carry), sanitize_text(text).alias("text"))
    matches = _find_matches(
        _normalise_text(col("text")), prepared_templates, min_percent
    )
    ranked = sort_array(
        transform(
            array_distinct(matches), lambda match: _match_sort_key(match, "shared")
        )
    )
    primary_match = get("matches", 0)
    scanned = with_columns_evaluated_once(texts, matches=ranked["match"]).withColumns(
        {name: primary_match[name] for name in ("licence", "family", "score")}
    )
    return unpack_carried_columns(scanned, "licence", "family", "score", "matches")


def _match_sort_key(match: Column, sort_field: str) -> Column:
    """Wrap a match in a struct that sorts by ``sort_field`` and then by score, both descending."""
    return struct(-match[sort_field], -match["score"], match.alias("match"))


def _normalise_text(text: Column) -> Column:
    text = lower(text)
    for pattern, replacement in _NORMALISATION_RULES:
        text = regexp_replace(text, pattern, replacement)
    return text


def _split_words(normalised_text: Column) -> Column:
    return array_remove(split(normalised_text, r"[ .\n]"), "")


def _adjacent_word_pairs(words: Column) -> Column:
    return transform(
        F.slice(words, 2, F.size(words)),
        lambda word, index: concat_ws(" ", words[index], word),
    )


def _numbered_bigrams(words: Column) -> Column:
    """Suffix each bigram with its occurrence index so that set intersection acts as multiset intersection."""

    def add_occurrence_index(sorted_pairs: Column) -> Column:
        return transform(
            sorted_pairs,
            lambda pair, index: concat_ws(
                " ", pair, index + 1 - array_position(sorted_pairs, pair)
            ),
        )

    return let(sort_array(_adjacent_word_pairs(words)), add_occurrence_index)


def _prepare_templates(
    spark: SparkSession, templates: Sequence[LicenceTemplate]
) -> list[Row]:
    """Tokenise the templates into words and bigrams using the same expressions as for documents."""
    templates_json = json.dumps([template._asdict() for template in templates])
    df = spark.range(1, numPartitions=1).select(
        inline(
            from_json(
                lit(templates_json),
                "array<struct<licence: string, family: string, text: string>>",
            )
        )
    )
    df = with_columns_evaluated_once(
        df, words=_split_words(_normalise_text(col("text")))
    ).filter(F.size("words") > 1)
    return df.select(
        "licence", "family", "words", _numbered_bigrams(col("words")).alias("bigrams")
    ).collect()


def _find_matches(
    normalised_text: Column, templates: Sequence[Row], min_percent: int
) -> Column:
    """Find matches in normalised text. A passage has ``words`` and the (line, index) of its first and last piece."""

    def match_passages(passages: Column) -> Column:
        def build_candidate(passage: Column, match: Column) -> Column:
            total_bigrams = F.round(2 * match["shared"] / match["score"])
            margin = 200 * match["shared"] - min_percent * total_bigrams
            bounds = (passage[name].alias(name) for name in ("first", "last"))
            return when(
                match.isNotNull(),
                struct(-margin, -match["score"], *bounds, match.alias("match")),
            )

        def match_passage(passage: Column) -> Column:
            return let(
                _best_match(passage, templates, min_percent),
                lambda match: build_candidate(passage, match),
            )

        return array_compact(transform(passages, match_passage))

    def split_line(line: Column, line_index: Column) -> Column:
        def build_piece(text: Column, index: Column) -> Column:
            position = array(line_index + 1, index)
            return struct(
                _split_words(text).alias("words"),
                position.alias("first"),
                position.alias("last"),
            )

        return F.filter(
            transform(split(line, r"\."), build_piece),
            lambda passage: F.size(passage["words"]) > 0,
        )

    def add_unless_overlapping(accepted: Column, run: Column) -> Column:
        def suppresses_run(other: Column) -> Column:
            return (
                (other["first"] <= run["last"])
                & (run["first"] <= other["last"])
                & (other <= run)
            )

        return when(exists(accepted, suppresses_run), accepted).otherwise(
            array_append(accepted, run)
        )

    def match_lines(lines: Column) -> Column:
        whole_lines = transform(
            F.filter(lines, lambda pieces: F.size(pieces) > 1), _merge_pieces
        )
        single_line_matches = match_passages(concat(flatten(lines), whole_lines))
        run_matches = let(
            flatten(lines),
            lambda pieces: _match_piece_runs(
                pieces, templates, min_percent, match_passages
            ),
        )
        return aggregate(
            sort_array(run_matches), single_line_matches, add_unless_overlapping
        )["match"]

    return let(transform(split(normalised_text, "\n"), split_line), match_lines)


def _merge_pieces(pieces: Column) -> Column:
    first = pieces[0]["first"]
    last = element_at(pieces, -1)["last"]
    return struct(
        flatten(pieces["words"]).alias("words"),
        first.alias("first"),
        last.alias("last"),
    )


def _match_piece_runs(
    pieces: Column,
    templates: Sequence[Row],
    min_percent: int,
    match_passages: Callable[[Column], Column],
) -> Column:
    """Find matches among multi-piece runs, applying ``match_passages`` to the runs of one start position at a time.

    A piece's ``known`` bigrams start in it and occur in some template. For a Dice threshold t, two bounds prune runs.
    If the known fraction of the bigrams that a piece adds at either end is below t / 2, the run has a larger margin
    without it. A matching run also cannot have more than (2 - t) / t times the bigrams that it could share.
    """
    bigram_parts = [
        bigram.rpartition(" ") for template in templates for bigram in template.bigrams
    ]
    vocabulary = sorted({pair for pair, _, _ in bigram_parts})
    max_occurrences = max(
        (int(occurrence) + 1 for _, _, occurrence in bigram_parts), default=0
    )
    max_template_size = max(
        (len(template.bigrams) for template in templates), default=0
    )

    def add_known_bigrams(piece: Column, index: Column) -> Column:
        words = array_append(piece["words"], get(pieces, index + 1)["words"][0])
        return piece.withField(
            "known",
            F.filter(
                let(words, _adjacent_word_pairs), lambda pair: pair.isin(vocabulary)
            ),
        )

    def is_viable_endpoint(piece: Column, extra_known: Column | int = 0) -> Column:
        return 200 * (F.size(piece["known"]) + extra_known).cast(
            "long"
        ) >= min_percent * _word_count(piece)

    def truncate_window(window: Column, max_shared: Column | int) -> Column:
        def accumulate(acc: Column, piece: Column) -> Column:
            size = acc[0] + _word_count(piece)
            return array(
                size,
                acc[1]
                + (min_percent * size <= (200 - min_percent) * max_shared).cast("long"),
            )

        return F.slice(
            window,
            1,
            aggregate(window, lit([-1, 0]).cast("array<long>"), accumulate)[1].cast(
                "int"
            ),
        )

    def match_prefixes(window: Column) -> Column:
        def build_run_ending_at(piece: Column, index: Column) -> Column:
            boundary_known = (F.size(get(window, index - 1)["known"]) > 0).cast("int")
            return when(
                (index > 0) & is_viable_endpoint(piece, boundary_known),
                let(F.slice(window, 1, index + 1), _merge_pieces),
            )

        return match_passages(array_compact(transform(window, build_run_ending_at)))

    def prune_and_match(window: Column) -> Column:
        return let(
            truncate_window(
                window,
                max_occurrences * F.size(array_distinct(flatten(window["known"]))),
            ),
            match_prefixes,
        )

    def match_all_runs(annotated_pieces: Column) -> Column:
        max_pieces = (
            (200 - min_percent) * max_template_size // min_percent + 1
            if min_percent
            else F.size(annotated_pieces)
        )

        def match_runs_starting_at(piece: Column, index: Column) -> Column:
            window = let(
                F.slice(annotated_pieces, index + 1, max_pieces),
                lambda lookahead: truncate_window(lookahead, max_template_size),
            )
            return when(is_viable_endpoint(piece), let(window, prune_and_match))

        return flatten(
            array_compact(transform(annotated_pieces, match_runs_starting_at))
        )

    return let(transform(pieces, add_known_bigrams), match_all_runs)


def _word_count(passage: Column) -> Column:
    return F.size(passage["words"]).cast("long")


def _best_match(passage: Column, templates: Sequence[Row], min_percent: int) -> Column:
    """Return a passage's best template match, or null if there is none.

    Lists of a and b bigrams reach a Dice coefficient t only if they share at least t / (2 - t) * max(a, b). The overlap
    is bounded by the shorter list and by the number of passage words in the template vocabulary. Bigrams are built
    only for passages that pass this prefilter, and compared only with templates of a compatible size.
    """
    template_sizes = [len(template.bigrams) for template in templates] or [0]
    vocabulary = sorted({word for template in templates for word in template.words})
    template_records = [
        {name: template[name] for name in ("licence", "family", "bigrams")}
        for template in templates
    ]

    def can_meet_threshold(max_shared: Column | int, size: Column | int) -> Column:
        return (200 - min_percent) * max_shared >= min_percent * size

    def score_template(bigrams: Column, template: Column) -> Column:
        total_bigrams = F.size(bigrams) + F.size(template["bigrams"])

        def build_sortable_match(shared: Column) -> Column:
            match = struct(
                *(template[name].alias(name) for name in ("licence", "family")),
                (2 * shared / total_bigrams).alias("score"),
                shared.alias("shared"),
                *(passage[name][0].alias(f"{name}_line") for name in ("first", "last")),
            )
            return when(
                200 * shared >= min_percent * total_bigrams,
                _match_sort_key(match, "score"),
            )

        return let(
            F.size(array_intersect(bigrams, template["bigrams"])), build_sortable_match
        )

    def find_best_template(bigrams: Column) -> Column:
        def has_compatible_size(template: Column) -> Column:
            passage_size = F.size(bigrams)
            template_size = F.size(template["bigrams"])
            return can_meet_threshold(
                least(passage_size, template_size),
                greatest(passage_size, template_size),
            )

        candidates = F.filter(
            from_json(lit(json.dumps(template_records)), _TEMPLATE_TYPE),
            has_compatible_size,
        )
        return array_min(
            transform(candidates, lambda template: score_template(bigrams, template))
        )["match"]

    def prefilter_and_match(words: Column) -> Column:
        size = F.size(words) - 1
        max_shared = F.size(F.filter(words, lambda word: word.isin(vocabulary))) - 1
        is_candidate = (
            can_meet_threshold(size, min(template_sizes))
            & can_meet_threshold(max(template_sizes), size)
            & can_meet_threshold(max_shared, size)
        )
        return when(is_candidate, let(_numbered_bigrams(words), find_best_template))

    return let(passage["words"], prefilter_and_match)
