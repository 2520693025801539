"""Small test corpora and reference implementations of shared steps. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext

SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key size count row place score kept ids spans cell block end slot n_tokens held_out class_id "
    "dropped_id used_id times _key_hash _range a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "One",
    "ÀB ñ 日本語 🙂 é",
    "a b c\u0085d",
    "nul\x00byte nul\x00\x00",
    "x" * 700,
    "ab " * 300,
]


def generate_random_text(
    rng: random.Random, num_words: int, vocabulary: int = 500
) -> str:
    """Generate random text with a heavily skewed word frequency distribution."""
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete words in a text."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"e{rng.randrange(6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def assign_doc_ids(texts: list, seed: int = 0) -> dict[int, str | None]:
    """Assign shuffled, non-contiguous IDs to texts, some negative and some beyond 32 bits."""
    ids = [(i - 3) * 7**12 for i in range(len(texts))]
    random.Random(seed).shuffle(ids)
    return dict(zip(ids, texts))


def create_documents_df(spark, texts: dict[int, str | None], partitions: int = 3):
    """Create a DataFrame of documents that all have the same source."""
    table = pa.table(
        {"doc_id": [*texts], "text": [*texts.values()], "source": ["s"] * len(texts)}
    )
    return spark.createDataFrame(table, SCHEMA).repartition(partitions)


def with_conflicting_columns(df):
    """Add a string column for each name in `CONFLICTING_COLUMNS`."""
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS])


def create_dirty_documents_df(spark, texts: dict[int, str | None]):
    """Create a documents DataFrame with added duplicates, a null ID and conflicting columns."""
    docs_df = create_documents_df(spark, texts)
    longest_id = max(texts, key=lambda doc_id: len(texts[doc_id] or ""))
    dirty_rows = [
        (None, texts[longest_id], "s"),
        (longest_id, texts[longest_id], "s"),
        (longest_id, "", None),
    ]
    return with_conflicting_columns(
        docs_df.union(spark.createDataFrame(dirty_rows, SCHEMA).coalesce(1))
    )


def inject_task_failure(df):
    """Simulate executor loss by failing each task's first attempt after it emits its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    renamed_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    return (
        renamed_df.coalesce(2)
        .mapInArrow(fail_first_attempt, renamed_df.schema)
        .toDF(*df.columns)
    )


def read_documents(input_dir: str) -> dict[int, str | None]:
    """Read a directory's documents table as a mapping from document ID to text."""
    table = pq.read_table(f"{input_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def split_normalized_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def compute_reference_components(ids, edges) -> dict[int, tuple[int, int]]:
    """Return each node's degree and the smallest ID in its connected component."""
    adjacency = {node: set() for node in ids}
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    component_ids = {}
    for start in sorted(ids):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += adjacency[node]
    return {node: (len(adjacency[node]), component_ids[node]) for node in ids}


def collect_by_id(df, *columns: str) -> dict:
    """Collect `columns` into a dict keyed by the first column of `df`, which must be unique."""
    rows = df.select(df.columns[0], *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
