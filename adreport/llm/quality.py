"""Quality filters that compare documents with per-language reference distributions, without UDFs."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adreport.folders import materialize
from adreport.llm.frames import SPACE, broadcast_if_small, clean_text, let, split_words
from adreport.operators.keys import join_on

_SYMBOLS = "#*$%&|<>"
# Most text consists of whitespace, lowercase letters, letters of caseless scripts, and combining marks.
_PLAIN_CHARS = rf"{SPACE}\p{{Ll}}\p{{Lo}}\p{{Lm}}\p{{M}}"
# Classes counted among the remaining characters: uppercase letters, digits, symbols and punctuation.
_RARE_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", _SYMBOLS, ".,;:'\"()\\-")
_WINDOW_WORDS = 3
# A text that accounts for more than 1/N of all rows is deduplicated when building the references.
_DOMINANT_SHARE_DIVISOR = 1000


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds, maximum distances, and the minimum lengths at which distance checks apply."""

    min_words: int = 50
    max_repeat_percent: int = 50
    common_words: int = 24
    max_char_distance: float = 0.25
    max_word_distance: float = 0.3
    min_chars_to_compare: int = 200
    min_words_to_compare: int = 50
    min_reference_words: int = 2000


def _count_chars(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", "")).cast("long")


def _array_sum(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _append_other_count(counts: Column, total: Column) -> Column:
    return let(
        counts, lambda values: F.array_append(values, total - _array_sum(values))
    )


def _char_histogram(text: Column, word_chars: Column) -> Column:
    """Count whitespace, plain letters, each rare character class, and all other characters."""

    def count_classes(rare_chars: Column) -> Column:
        common_counts = [F.length(text) - word_chars, word_chars - F.length(rare_chars)]
        return F.array(
            *common_counts,
            *(_count_chars(rare_chars, char_class) for char_class in _RARE_CLASSES),
        )

    # Strip the ASCII class first: it is several times faster and leaves little input for the Unicode regex.
    rare_chars = F.regexp_replace(
        F.regexp_replace(text, "[a-z ]+", ""), f"[{_PLAIN_CHARS}]+", ""
    )
    return _append_other_count(let(rare_chars, count_classes), F.length(text))


def _word_histogram(words: Column, common_words: Column, max_bytes: Column) -> Column:
    """Count each common word, with a final bucket for all other words."""

    def count_matches(matches: Column) -> Column:
        return F.transform(
            common_words,
            lambda word: (F.size(matches) - F.size(F.array_remove(matches, word))).cast(
                "long"
            ),
        )

    matches = F.filter(
        words,
        lambda word: (F.octet_length(word) <= max_bytes)
        & F.array_contains(common_words, word),
    )
    return _append_other_count(let(matches, count_matches), F.size(words))


def _normalize_counts(counts: Column) -> Column:
    def normalize(values: Column) -> Column:
        return let(
            _array_sum(values),
            lambda total: F.transform(values, lambda count: F.try_divide(count, total)),
        )

    return let(counts, normalize)


def jensen_shannon_distance(distribution: Column, reference: Column) -> Column:
    """Return the Jensen-Shannon distance, from 0 (identical) to 1 (disjoint), or null if an input is null."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, q * 0).otherwise(p * F.log2(2 * p / (p + q)))

    terms = F.zip_with(
        distribution, reference, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2
    )
    return F.sqrt(F.abs(F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)))


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    return let(
        lines, lambda non_blank: F.size(non_blank) - F.size(F.array_distinct(non_blank))
    ).cast("long")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Each trigram is encoded as an integer key: its hash, with its position in the low bits. Sorting the keys
    makes equal trigrams adjacent in O(n log n), and adjacent keys with equal hashes are compared word by word.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [words[pos + offset] for offset in range(_WINDOW_WORDS)]

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            F.transform(
                starts,
                lambda pos, i: F.least(
                    pos - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)
                ),
            )
        )

    def count_repeats(mask: Column) -> Column:
        def decode_pos(key: Column) -> Column:
            return (mask - key.bitwiseAND(mask)).cast("int")

        def find_repeat_starts(keys: Column) -> Column:
            def equals_next(i: Column) -> Column:
                same_words = F.array(*get_ngram(decode_pos(keys[i]))) == F.array(
                    *get_ngram(decode_pos(keys[i + 1]))
                )
                return (keys[i].bitwiseOR(mask) >= keys[i + 1]) & same_words

            match_indices = F.filter(
                F.sequence(F.lit(0), F.size(keys) - 2), equals_next
            )
            starts = F.transform(
                match_indices,
                lambda i: F.array(decode_pos(keys[i]), decode_pos(keys[i + 1])),
            )
            return F.sort_array(F.flatten(starts))

        positions = F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS)
        keys = F.transform(
            positions, lambda pos: F.xxhash64(*get_ngram(pos)).bitwiseOR(mask) - pos
        )
        return let(let(F.sort_array(keys), find_repeat_starts), count_covered_words)

    mask = F.pow(2, F.ceil(F.log2(F.size(words)))).cast("long") - 1
    return F.when(F.size(words) > _WINDOW_WORDS, let(mask, count_repeats)).otherwise(0)


def _with_counts(df: DataFrame) -> DataFrame:
    df = df.withColumn("words", split_words(F.col("text")))
    sizes = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
    }
    df = df.withColumns({name: size.cast("long") for name, size in sizes.items()})
    return df.withColumn("chars", _char_histogram(F.col("text"), F.col("word_chars")))


def _deduplicate_dominant_texts(df: DataFrame) -> DataFrame:
    """Deduplicate very frequent texts. The frequency threshold bounds their number and the broadcast size."""
    df = df.withColumn("digest", F.xxhash64("text", "lang"))
    text_counts = df.groupBy("digest").agg(
        F.count("*").alias("count"), F.min("doc_id").alias("first")
    )
    dominant = materialize(
        text_counts.filter(
            F.col("count") > max(df.count() / _DOMINANT_SHARE_DIVISOR, 1)
        )
    )
    joined = df.join(F.broadcast(dominant), "digest", "left")
    return joined.filter("count IS NULL OR doc_id <=> first").select("lang", "text")


def _select_text_and_language(
    docs: DataFrame, id_col: str, text_col: str, lang_col: str
) -> DataFrame:
    lang = F.col(lang_col).cast("string").alias("lang")
    return docs.select(
        F.col(id_col).alias("doc_id"), clean_text(text_col).alias("text"), lang
    )


def language_references(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Compute reference distributions for each language with enough words.

    Returns one row per ``lang`` with its ``char_shares``, ``common`` words and ``word_shares``. All
    documents contribute, but heavily duplicated texts count once so that they cannot skew the reference.
    """
    df = _with_counts(
        _deduplicate_dominant_texts(
            _select_text_and_language(docs, id_col, text_col, lang_col)
        )
    )
    # Exploding a single-element array stops the optimizer from recomputing the histogram for each sum.
    histograms = df.select(
        "lang", "n_words", F.explode_outer(F.array("chars")).alias("chars")
    )
    char_totals = F.array(
        *(F.sum(F.col("chars")[i]) for i in range(len(_RARE_CLASSES) + 3))
    )
    lang_totals = histograms.groupBy("lang").agg(
        char_totals.alias("chars"), F.sum("n_words").alias("total_words")
    )

    word_counts = (
        df.select("lang", F.explode_outer("words").alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    ranked = (
        word_counts.filter("word IS NOT NULL")
        .withColumn("rank", rank)
        .filter(F.col("rank") <= rules.common_words)
    )
    top_words = ranked.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias("top")
    )

    references = join_on(
        lang_totals.filter(F.col("total_words") >= rules.min_reference_words),
        top_words,
        ["lang"],
    )
    return materialize(
        references.select(
            "lang",
            _normalize_counts(F.col("chars")).alias("char_shares"),
            F.col("top.word").alias("common"),
            _normalize_counts(
                _append_other_count(F.col("top.count"), F.col("total_words"))
            ).alias("word_shares"),
        )
    )


def _exceeds_distance_limit(
    distance_col: str, shares_col: str, length: Column, min_length: int, limit: float
) -> Column:
    """Check whether a distance exceeds the limit, allowing for sampling noise at this text length."""
    sampling_bias = F.try_divide(F.size(shares_col) - 1, length * 8 * math.log(2))
    return F.coalesce(
        (length >= min_length) & (F.pow(distance_col, 2) > limit**2 + sampling_bias),
        F.lit(False),
    )


def judge_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Compute each document's quality metrics, distances from its language reference, and ``kept`` flag.

    ``base_failed`` flags texts that are too short or too repetitive. Other texts are kept unless the
    Jensen-Shannon distance of their character-class or common-word distribution exceeds its limit.
    ``references`` is the output of ``language_references`` and is computed from ``docs`` by default. No text
    is shuffled as long as the references are small enough to broadcast.

    Returns one row per input row, including duplicates and null ids. Null and empty texts have counts of 0
    and fail the base rules; long texts are not truncated. A language without a reference has null distances,
    and a null language has a null word distance; null distances never fail a document. Word frequency ties
    in the reference are broken by code point order. Empty input returns no rows.
    """
    if references is None:
        references = language_references(docs, rules, id_col, text_col, lang_col)
    references = references.withColumn(
        "longest", F.array_max(F.transform("common", lambda w: F.octet_length(w)))
    )
    max_word_bytes = references.agg(F.max("longest")).first()[0] or 0
    references = broadcast_if_small(
        references, row_bytes=(max_word_bytes + 32) * rules.common_words + 256
    )
    df = _with_counts(
        join_on(
            _select_text_and_language(docs, id_col, text_col, lang_col),
            references,
            ["lang"],
            "left",
        )
    )

    text = F.col("text")
    words = F.col("words")
    n_words = F.col("n_words")
    char_shares = _normalize_counts(F.col("chars"))
    word_shares = _normalize_counts(
        _word_histogram(words, F.col("common"), F.col("longest"))
    )
    word_distance = F.when(
        F.col("lang").isNotNull(),
        jensen_shannon_distance(word_shares, F.col("word_shares")),
    )
    metrics = {
        "n_symbols": F.col("chars")[2 + _RARE_CLASSES.index(_SYMBOLS)],
        "n_dup_lines": _count_duplicate_lines(text),
        "n_repeat_words": _count_repeated_words(words),
        "char_distance": jensen_shannon_distance(char_shares, F.col("char_shares")),
        "word_distance": word_distance,
    }
    df = df.withColumns({**metrics, "n_chars": F.length(text).cast("long")})

    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_char_outlier = _exceeds_distance_limit(
        "char_distance",
        "char_shares",
        F.col("n_chars"),
        rules.min_chars_to_compare,
        rules.max_char_distance,
    )
    is_word_outlier = _exceeds_distance_limit(
        "word_distance",
        "word_shares",
        n_words,
        rules.min_words_to_compare,
        rules.max_word_distance,
    )
    flags = base_failed.alias("base_failed"), (
        ~(base_failed | is_char_outlier | is_word_outlier)
    ).alias("kept")
    return df.select("doc_id", "n_words", "word_chars", *metrics, *flags)
