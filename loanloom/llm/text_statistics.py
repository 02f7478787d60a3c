"""Document-level text statistics computed with native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.columns import column
from loanloom.llm.frames import WORD_PATTERN, bind_once, with_struct_fields, split_words

SYMBOL_PATTERN = "[#*$%&|<>]"


def with_text_statistics(
    docs: DataFrame, ngram_size: int = 8, text_column: str = "text"
) -> DataFrame:
    """Add five count columns, overwriting any with the same names. All are 0 for a null or empty text.

    n_words         words delimited by ASCII whitespace
    word_chars      code points in those words
    n_symbols       occurrences of the characters `# * $ % & | < >`
    n_dup_lines     lines that contain a word and duplicate an earlier line
    n_repeat_words  words covered by a repeated n-gram of `ngram_size` words, including its first occurrence
    """
    text = F.coalesce(column(text_column).cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_statistics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": bind_once(lines, _count_duplicates),
            "n_repeat_words": _count_words_in_repeated_windows(words, ngram_size),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    # A generator is evaluated once per row, no matter how often downstream steps reference its fields.
    return with_struct_fields(
        docs, F.explode(F.array(bind_once(split_words(text), compute_statistics)))
    )


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _count_words_in_repeated_windows(words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams.

    A hash check rules out most texts. For the rest, the n-grams are sorted and compared exactly.
    """
    starts = F.sequence(F.lit(0), F.size(words) - ngram_size)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(ngram_size)]

    def to_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def equals_neighbor(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(sorted_ngrams, i - 1)["words"],
                F.get(sorted_ngrams, i + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_ngrams, equals_neighbor)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        lengths = F.transform(
            repeat_starts,
            lambda start, i: F.least(
                F.get(repeat_starts, i + 1) - start, F.lit(ngram_size)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    exact_count = bind_once(
        bind_once(
            F.sort_array(F.transform(starts, to_ngram_struct)), find_repeat_starts
        ),
        count_covered_words,
    )
    return (
        F.when(F.size(words) <= ngram_size, 0)
        .when(bind_once(hashes, _count_duplicates) == 0, 0)
        .otherwise(exact_count)
    )
