"""Compare documents and maintain a MinHash signature index for near-duplicate lookups."""

from pyspark.sql import DataFrame, SparkSession

from lodesift.functions.minhash import N_HASHES
from lodesift.functions.text import SHINGLE_LENGTH
from lodesift.operators.document_collections import compare_collections
from lodesift.operators.documents import compute_minhash_signatures
from lodesift.operators.near_duplicates import SEARCH_HASHES, match_signatures
from lodesift.scale.scratch import materialize
from lodesift.sources.batch_table import BatchTable
from lodesift.sources.results import Run
from lodesift.sources.steps import StepCheckpoints

MATCH_THRESHOLD = 0.7


def compare_documents(
    documents: DataFrame,
    run: Run,
    n_hashes: int = N_HASHES,
    length: int = SHINGLE_LENGTH,
) -> DataFrame:
    """Save the documents' ``signatures``, then save and return each collection's ``pairs``."""
    signatures = run.save(
        "signatures", compute_minhash_signatures(documents, n_hashes, length)
    )
    return run.save(
        "pairs", compare_collections(documents, signatures, n_hashes, length)
    )


class SignatureIndex:
    """A persistent table of MinHash signatures, so searches do not rehash indexed documents."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        n_hashes: int = SEARCH_HASHES,
        length: int = SHINGLE_LENGTH,
    ):
        StepCheckpoints(spark, path).require_settings(n_hashes=n_hashes, length=length)
        self.table = BatchTable(spark, path)
        self._settings = {"n_hashes": n_hashes, "length": length}

    def add(self, documents: DataFrame) -> None:
        """Compute and store signatures for documents whose ``doc_id`` is not yet indexed."""
        signatures = compute_minhash_signatures(
            self._unknown(documents), **self._settings
        )
        self.table.write(self.table.next_batch(), signatures)

    def match_and_add(
        self,
        new_documents: DataFrame,
        corpus: DataFrame,
        threshold: float = MATCH_THRESHOLD,
    ) -> DataFrame:
        """Match ``new_documents`` to similar indexed documents, then add them to the index.

        ``corpus`` must contain the text of both. New documents are never matched to each other, so
        the call is idempotent: a rerun returns the same pairs and writes no duplicates.
        """
        batch_id = self.table.next_batch()
        signatures = materialize(
            compute_minhash_signatures(new_documents, **self._settings)
        )
        existing_signatures = self.table.before(batch_id, signatures).join(
            signatures, "doc_id", "anti"
        )
        matches = match_signatures(
            signatures, existing_signatures, corpus, threshold, **self._settings
        )
        self.table.write(batch_id, self._unknown(signatures))
        return matches

    def _unknown(self, df: DataFrame) -> DataFrame:
        indexed = self.table.before(self.table.next_batch(), df.select("doc_id"))
        return df.join(indexed, "doc_id", "anti")
