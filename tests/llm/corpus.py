"""Small test corpora. All texts are synthetic, including the malformed ones."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import make_df
from tickloom.llm.tables import DOCUMENTS_SCHEMA

SYLLABLES = {
    "en": "th ing er on wh ed ly ea ou st".split(),
    "de": "sch ung keit ver ü ß ein ach ge pf".split(),
    "fr": "eau oi é è que ment ç ai eux elle".split(),
    "es": "ción ñ ll ado í os rr ez ga ue".split(),
    "ru": "ст ов ый ны ра ще по ли ть ка".split(),
}
FUNCTION_WORDS = {
    "en": "the of and to a in is that".split(),
    "de": "der die das und den von zu mit".split(),
    "fr": "le les et une du est dans pour".split(),
    "es": "el los las y del por con para".split(),
    "ru": "и в не на что он как это".split(),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c\n",
    "word",
    "12 34 !!",
    "no\u00a0break\u2003space and a nul\x00 byte",
    "\U0001f600 \U00020000 e\u0301 İstanbul STRASSE",
    "x" * 3000,
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row count tokens n_tokens lines kept removed rate copies stays measures".split()


def generate_text(rng: random.Random, word_count: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words mixed with about 25% function words."""

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(FUNCTION_WORDS[lang])
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))

    return " ".join(
        generate_word() + "." * (rng.random() < 0.1) for _ in range(word_count)
    )


def replace_random_words(rng: random.Random, text: str, count: int) -> str:
    """Replace `count` randomly chosen words in `text` with random strings."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), count):
        words[index] = "".join(rng.choices("bcdfgjkmpvxz", k=7))
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from `(doc_id, text[, lang[, source]])` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return make_df(spark, full_rows, DOCUMENTS_SCHEMA).repartition(partitions)


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Build rows covering the edge-case texts and null ids, languages and sources."""
    rows = [
        (first_id + index, text, None, None)
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [*rows, (None, None, None, None), (None, "a text without an id", "en", None)]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return docs.withColumns({**extra_columns, "tags": create_map(lit("a"), lit(1))})


def add_invalid_utf8_document(docs: DataFrame, doc_id: int) -> DataFrame:
    """Append a document whose text is not valid UTF-8."""
    invalid_text = lit(b"caf\xe9 au lait \xff\xfe").cast("string")
    return docs.union(
        documents(docs.sparkSession, [(doc_id, "")]).withColumn("text", invalid_text)
    )
