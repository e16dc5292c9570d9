"""Small synthetic tables with edge-case rows, for analyses that cannot be expressed in SQL."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.samples import make_synthetic_texts

N_CAMPS, ITEMS_PER_CAMP = 3, 16
MOODS = ("glad", "sad", "calm", "bold", "shy", "warm")
COLOURS = ("red", "blue", "green")


def ratings() -> list[tuple]:
    """Build ratings where users rate items in their own cluster more often and more highly."""
    rng, records = random.Random(0), []
    for user in range(150):
        for item in range(N_CAMPS * ITEMS_PER_CAMP):
            is_same_cluster = user % N_CAMPS == item % N_CAMPS
            if rng.random() < (0.7 if is_same_cluster else 0.15):
                rating = (4.0 if is_same_cluster else 1.5) + rng.choice((-0.5, 0, 0.5))
                records.append((f"u{user}", f"{item:03}", rating, rng.randrange(50)))
    edge_cases = [
        (None, "000", 3.0, 1),
        ("u0", None, 3.0, 1),
        ("u0", "001", math.nan, 99),
    ]
    edge_cases += [
        ("u1", "000", None, 99),
        ("u2", "000", 3.0, None),
        ("U0", "0", 9.0, 1),
    ]
    constant_ratings = [(f"u{user}", "flat", 3.5, -1) for user in range(40)]
    return records + records[:30] + edge_cases + constant_ratings


def documents() -> list[tuple]:
    """Build documents, half added after September 2024, some with null timestamp or collection."""
    cutoff = datetime(2024, 10, 1, tzinfo=UTC)
    timestamps = [cutoff - timedelta(microseconds=1), cutoff, None, cutoff]
    return [
        (
            doc_id,
            None if doc_id % 11 == 0 else doc_id // 45,
            text,
            timestamps[doc_id % 4],
        )
        for doc_id, text in enumerate(make_synthetic_texts())
    ]


def crawl_lines() -> list[tuple]:
    """Build crawl lines where mood words and color words appear in distinct contexts."""
    rng = random.Random(0)
    texts = [f"I feel {rng.choice(MOODS)} today indeed" for _ in range(400)]
    texts += [
        f"please paint {rng.choice(COLOURS)} walls here rare{n}" for n in range(200)
    ]
    return [
        ("file", line_no, text) for line_no, text in enumerate([*texts, "", "\t", "😀"])
    ]


def matrix_cells() -> list[tuple]:
    """Build cells where M has one row [1 + 2, 4], N sums to zero, and the rest are invalid."""
    valid_cells = [("m", 0, 0, 1.0), ("M", 0, 0, 2.0), ("m", 0, 1, 4.0)]
    valid_cells += [("n", 0, 0, 1.0), ("other", 0, 0, -1.0)]
    invalid_cells = [
        ("m", 9, 0, 7.0),
        ("m", 1, 1, math.inf),
        (None, 0, 0, 7.0),
        ("m", None, 0, 7.0),
    ]
    return [
        (product_id, *cell)
        for product_id in (1, 2)
        for cell in valid_cells + invalid_cells
    ]


def write(data_dir: Path) -> str:
    """Write all tables to the directory as Parquet and return its path."""
    tables = {
        "ratings": ("user_id item_id rating ts", ratings()),
        "target_items": (
            "item_id",
            [("000",), ("000",), ("flat",), ("unknown",), (None,)],
        ),
        "documents": ("doc_id collection_id text added_at", documents()),
        "collection_docs": ("doc_id collection_id text added_at", documents()),
        "crawl_lines": ("file_path line_no line_text", crawl_lines()),
        "matrix_cells": ("product_id matrix_label i j cell_value", matrix_cells()),
        "matrix_shapes": ("product_id m_rows m_cols n_rows n_cols", [(1, 2, 2, 2, 2)]),
    }
    for name, (columns, records) in tables.items():
        table = pa.table(list(map(list, zip(*records))), names=columns.split())
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
