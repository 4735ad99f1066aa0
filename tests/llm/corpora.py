"""Synthetic documents and helpers for testing the corpus operators."""

import random
import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sá",
    "vel",
    "or",
    "nix",
    "da",
    "pe",
    "ür",
    "gan",
    "shi",
]
# Nonsense words used as placeholders for real toxic terms.
TOXIC_WORDS = ["grumblewit", "grumblewart", "zorp", "blargh"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "a  b \n\n c\t'll it's,  .!? 12,5 ",
    "nul\0inside, no  break,  em　 wide\u0085 next × ÷ é é",
    "漢字かな交じり文 🙂🙃 Ελληνικά עברית",
    "ab" * 3000,
]


def words(seed, num_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def make_text(seed, num_words):
    return " ".join(words(seed, num_words))


def make_toxic_text(seed, num_words=40):
    rng = random.Random(seed)
    tokens = words(seed, num_words)
    for toxic_word in rng.sample(TOXIC_WORDS, 2):
        tokens.insert(rng.randrange(num_words), toxic_word)
    return " ".join(tokens)


def make_documents_df(spark, rows, num_partitions=3, **others):
    """Create a DataFrame from ``(doc_id, text)`` rows, adding a constant column for each extra keyword argument."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **{name: pa.repeat(value, len(rows)) for name, value in others.items()},
    }
    return spark.createDataFrame(pa.table(columns)).repartition(num_partitions)


def read_parquet_rows(sf_dir, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{sf_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def copy_with_flipped_holdout_labels(source_dir, target_dir):
    labels = pq.read_table(f"{source_dir}/labels.parquet").to_pylist()
    for row in labels:
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0:
            row.update(quality=1 - row["quality"], toxic=1 - row["toxic"])
    pq.write_table(pa.Table.from_pylist(labels), target_dir / "labels.parquet")
    shutil.copyfile(f"{source_dir}/documents.parquet", target_dir / "documents.parquet")
    return str(target_dir)


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
