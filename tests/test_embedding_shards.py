"""The vectors of a large graph travel between shards instead of along every link."""

import numpy as np
import pyarrow as pa
import pytest

from kindred.functions import packing
from kindred.operators.graph import embedding, relay
from tests.failures import LARGE_INPUT_CONF, configured
from tests.support import rows, shuffled_megabytes


def test_packed_vectors_keep_signs_zeros_and_any_scale():
    given = np.random.default_rng(0).normal(size=(5, 7)) * np.array(
        [[1e-200], [1], [1e200], [0], [1]]
    )
    given[4] = [1, -1, 0, np.nextafter(2, 0), -np.nextafter(2, 0), 0.5, 1e-30]
    packed = packing.pack_vectors(given)
    errors = np.abs(
        packing.unpack_vectors(pa.chunked_array([packed[:2], packed[2:]])) - given
    )
    assert (errors <= 4e-12 * np.abs(given).max(axis=1, keepdims=True)).all()


def test_a_large_graph_shuffles_less_than_one_vector_for_each_link(spark):
    users, circle, dims = 40_000, 50, 64
    friends = f"transform(sequence(1, 8), at -> id - id % {circle} + pmod(hash(id, at), {circle})) AS friends"
    lists = spark.range(users).selectExpr("id AS user_id", friends)
    with configured(
        spark, LARGE_INPUT_CONF | {"spark.sql.shuffle.partitions": "24"}
    ), shuffled_megabytes(spark) as shuffled:
        found, links = (
            embedding.embed_users(lists, dims)
            .selectExpr("count(*)", "sum(degree + 1)")
            .first()
        )
    assert found == users
    assert shuffled[0] * 1e6 < links * 8 * dims
