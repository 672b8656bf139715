import numpy as np
import pytest
from pyspark.errors import AnalysisException

from ringplan.llm.vector_codes import Codebooks, decode_vectors, encode_vectors
from tests.support import assert_rows_equal, make_df

CODEBOOKS = Codebooks(
    np.array([[[0, 0], [8, -8], [1, 2]], [[4, 4], [-4, 0], [9, 9]]]), scale=4
)


def test_codebooks_save_load_round_trip(spark, tmp_path):
    path = str(tmp_path / "books")
    CODEBOOKS.save(spark, path)
    encoded_df = encode_vectors(
        make_df("embedding array<float>", [([2.0, -2.0, 1.0, 1.0],)]), CODEBOOKS
    )
    decoded_df = decode_vectors(encoded_df, Codebooks.load(spark, path))
    assert_rows_equal(
        decoded_df.select("code", "decoded"),
        [(b"\x01\x00", [2.125, -1.875, 1.125, 1.125])],
    )
    with pytest.raises(AnalysisException, match="already exists"):
        CODEBOOKS.save(spark, path)


def test_save_load_preserves_shape_of_empty_codebooks(spark, tmp_path):
    path = str(tmp_path / "books")
    Codebooks(CODEBOOKS.entries[:, :0], CODEBOOKS.scale).save(spark, path)
    assert Codebooks.load(spark, path).entries.shape == (2, 0, 2)


def test_load_rejects_non_codebook_table(spark, tmp_path):
    path = str(tmp_path / "other")
    spark.range(1).write.parquet(path)
    with pytest.raises(ValueError, match="one set of codebooks"):
        Codebooks.load(spark, path)
