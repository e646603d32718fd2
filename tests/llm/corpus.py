"""Small synthetic corpora for tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABEL_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  leading and trailing  \n",
    "Ärger ÄRGER naïve 東京 🙂 no break wide \u0085 next\x1cfile nul\x00byte",
    "it's they'll I'M don't 123 4.5,6 a.b,c ... !? <|endoftext|> é è ß   　\n\n x",
]

# Column names that the operators use for their own results.
CONFLICTING_COLUMNS = (
    "score v cut row spans key count tree label toxic quality entries fingerprint component_id "
    "held_out ids length offset rank lane bucket n_words own match directory tokens"
).split()

_SYLLABLES = "ka lo mi ne pu ra si to ve wa ber dan fel gor hin".split()
# Mild insults, which stand in for toxic language.
_INSULTS = "dolt numbskull nitwit blockhead oaf".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def prose(chance: random.Random, words: int) -> str:
    """Generate text from random pseudo-words, with punctuation and line breaks."""
    pseudo_words = (
        "".join(chance.choices(_SYLLABLES, k=chance.randint(1, 3)))
        for _ in range(words)
    )
    separators = chance.choices([" ", ", ", ". ", ".\n"], [30, 2, 3, 1], k=words)
    return "".join(
        word + separator for word, separator in zip(pseudo_words, separators)
    ).rstrip()


def junk(chance: random.Random, words: int) -> str:
    base_words = prose(chance, words).split()
    variants = [
        [word + chance.choice(["###", "$$$"]) for word in base_words],
        [word.upper() + "!!" for word in base_words],
        base_words[:2] * (words // 2),
    ]
    return " ".join(chance.choice(variants))


def add_insults(chance: random.Random, text: str) -> str:
    words = text.split(" ")
    for insult in chance.choices(_INSULTS, k=4):
        words.insert(chance.randrange(len(words)), insult)
    return " ".join(words)


def generate_labelled_texts(count: int, seed: int = 1) -> list[tuple[str, int, int]]:
    """Generate (text, quality, toxic) tuples. About 1/5 are low quality and 1/7 are toxic."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        quality = rng.random() > 1 / 5
        toxic = rng.random() < 1 / 7
        text = (prose if quality else junk)(rng, rng.randint(60, 200))
        rows.append(
            (add_insults(rng, text) if toxic else text, int(quality), int(toxic))
        )
    return rows


def build_documents_table(
    texts: list[str | None], ids: list[int | None] | None = None
) -> pa.Table:
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "source": "web",
            "n_chars": len(text or ""),
        }
        for doc_id, text in zip(ids or range(len(texts)), texts, strict=True)
    ]
    return pa.Table.from_pylist(rows, SCHEMA)


def documents(
    spark, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    return spark.createDataFrame(build_documents_table(texts, ids)).repartition(3)


def build_labels_table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(LABEL_SCHEMA.names, row)) for row in rows], LABEL_SCHEMA
    )


def create_labels_df(spark, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(build_labels_table(rows))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def create_dirty_documents(spark, first_text: str, second_text: str) -> DataFrame:
    """Create documents 1 and 2, plus a duplicate, null text for ID 2, nulls and extra columns."""
    df = documents(
        spark,
        [first_text, first_text, second_text, None, "no id", None],
        [1, 1, 2, 2, None, None],
    )
    masked_columns = {
        name: F.when(F.col("text").isNotNull(), F.col(name))
        for name in SCHEMA.names[2:]
    }
    return add_conflicting_columns(df.withColumns(masked_columns))


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
