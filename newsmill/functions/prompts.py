"""The classification prompt and the labels read from model answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsmill.functions.text import truncate_utf8

LABELS = ("article", "error", "unknown")
TEXT_LIMIT = 2000

# The fixed prompt around a page's text; it ends with one LF after 'Label:'.
PROMPT_HEAD = "[text]\n"
PROMPT_TAIL = (
    "\n\n[Question]\n"
    "Classify the text above strictly into one of the following labels:\n"
    "- article\n"
    "- error\n"
    "- unknown\n"
    "\n"
    "Label:\n"
)
# Where the echoed prompt ends inside a model answer.
ANSWER_MARKER = "- unknown\n\nLabel:"
# A label as a whole word: not preceded or followed by a letter, digit or '_'.
LABEL_WORD = r"(?<![\p{L}\p{N}_])(article|error|unknown)(?![\p{L}\p{N}_])"


def build_prompt(text: Column, limit: int = TEXT_LIMIT) -> Column:
    """Wrap normalised text, cut to ``limit`` UTF-8 bytes on a character
    boundary, in the classification prompt."""
    return F.concat(F.lit(PROMPT_HEAD), truncate_utf8(text, limit), F.lit(PROMPT_TAIL))


def completion(answer: Column) -> Column:
    """The part of an answer after the last echoed prompt end (the whole
    answer when the prompt is not echoed)."""
    return F.substring_index(answer, ANSWER_MARKER, -1)


def parse_label(answer: Column) -> Column:
    """'article', 'error' or 'unknown': the first label word of the
    completion, ignoring case; 'unknown' when none occurs; null for a
    null answer."""
    found = F.regexp_extract(F.lower(completion(answer)), LABEL_WORD, 1)
    return F.when(answer.isNotNull(), F.when(found == "", F.lit("unknown")).otherwise(found))
