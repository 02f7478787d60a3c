"""Filter lines by quality rules and flag documents that lose too much text, in a single Spark projection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.columns import column
from loanloom.llm.frames import WORD_PATTERN, bind_once, with_struct_fields
from loanloom.llm.text_statistics import SYMBOL_PATTERN

RULES = ("navigation", "boilerplate", "punctuation")

SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*+(?:\s|$)|[。！？।؟]|[:;]\s*+$"""
MENU_SEPARATOR_PATTERN = r"\||\s[>»›·•/]\s"

# Common labels of website links and buttons.
MENU_LABELS = (
    "about us",
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

# Common phrases in website banners, footers and placeholders.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use of cookies",
    "uses cookies",
    "we use cookies",
)


@dataclass(frozen=True)
class LineRules:
    """Line-level quality rules. Blank lines always pass; other lines fail under these conditions:

    navigation   the line is one of `menu_labels`, or a delimited list of three or more entries that
                 average at most `menu_entry_chars`
    boilerplate  it contains one of `boilerplate_phrases` and is no longer than `boilerplate_chars`
    punctuation  it has no sentence terminator, or its ratio of symbols and repeated ! or ? exceeds
                 `max_symbol_share`
    """

    menu_labels: tuple[str, ...] = MENU_LABELS
    menu_entry_chars: int = 30
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    boilerplate_chars: int = 300
    max_symbol_share: float = 0.08

    def first_failure(self, line: Column) -> Column:
        """Return the name of the first rule the line fails, or null if it passes."""
        return (
            F.when(~line.rlike(WORD_PATTERN), None)
            .when(self._is_navigation(line), "navigation")
            .when(self._is_boilerplate(line), "boilerplate")
            .when(self._is_badly_punctuated(line), "punctuation")
        )

    def _is_navigation(self, line: Column) -> Column:
        entry_count = F.regexp_count(line, F.lit(MENU_SEPARATOR_PATTERN)) + 1
        is_list = entry_count >= F.greatest(
            F.length(line) / self.menu_entry_chars, F.lit(3)
        )
        is_label = F.lower(F.btrim(line, F.lit(" \t\r.!:<>«»"))).isin(*self.menu_labels)
        return is_list | ((F.length(line) <= self.menu_entry_chars) & is_label)

    def _is_boilerplate(self, line: Column) -> Column:
        phrases = F.array(*map(F.lit, self.boilerplate_phrases)).cast("array<string>")
        contains_phrase = bind_once(
            F.lower(line),
            lambda lowered: F.exists(phrases, lambda p: lowered.contains(p)),
        )
        return (F.length(line) <= self.boilerplate_chars) & contains_phrase

    def _is_badly_punctuated(self, line: Column) -> Column:
        symbol_count = F.regexp_count(line, F.lit(f"{SYMBOL_PATTERN}|[!?](?=[!?])"))
        return ~line.rlike(SENTENCE_END_PATTERN) | (
            symbol_count > self.max_symbol_share * F.length(line)
        )


def clean_lines(
    docs: DataFrame,
    rules: LineRules = LineRules(),
    max_removed_ratio: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that fail `rules`, and flag each document based on the fraction of text removed.

    Adds `clean_text`, the number of lines removed by each rule (`navigation_lines`, `boilerplate_lines`,
    `punctuation_lines`), `lost_share` (the fraction of characters removed, excluding newlines) and `kept`,
    which is true if at least one word remains and `lost_share` is at most `max_removed_ratio` (inclusive).

    Null text stays null. Null and empty texts have a `lost_share` of 0 and `kept` set to false. Long texts
    are not truncated. Rows are evaluated independently, so duplicates get the same result and empty input
    produces an empty result. Other columns pass through, including nulls, unless an added column has the
    same name.
    """
    text = column(text_column).cast("string")

    def evaluate_line(line: Column) -> Column:
        return F.struct(line.alias("text"), rules.first_failure(line).alias("failure"))

    def count_chars(lines: Column) -> Column:
        return F.aggregate(
            lines,
            F.lit(0).cast("long"),
            lambda total, line: total + F.length(line["text"]),
        )

    def summarize(lines: Column) -> Column:
        def filter_by_failure(rule: str | None) -> Column:
            return F.filter(lines, lambda line: line["failure"].eqNullSafe(rule))

        passed = filter_by_failure(None)
        removed_ratio = F.coalesce(
            F.try_divide(count_chars(lines) - count_chars(passed), count_chars(lines)),
            F.lit(0.0),
        )
        has_word = F.exists(passed, lambda line: line["text"].rlike(WORD_PATTERN))
        return F.struct(
            F.when(text.isNotNull(), F.array_join(passed["text"], "\n")).alias(
                "clean_text"
            ),
            *(
                F.size(filter_by_failure(rule)).cast("long").alias(f"{rule}_lines")
                for rule in RULES
            ),
            removed_ratio.alias("lost_share"),
            (has_word & (removed_ratio <= max_removed_ratio)).alias("kept"),
        )

    evaluated_lines = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"), evaluate_line
    )
    # A generator (explode) is evaluated once per row, however often downstream steps reference its fields.
    return with_struct_fields(
        docs, F.explode(F.array(bind_once(evaluated_lines, summarize)))
    )
