"""Table sizes against Python's own compact JSON encoding of the same rows."""

import hashlib
import json
import os

import pytest

from railspark.plans import jobs
from railspark.session import table

FIELDS = ["row_id", "code", "name", "address"]


def _json_bytes(row) -> int:
    doc = {k: row[k] for k in FIELDS if row[k] is not None}
    return len(json.dumps(doc, ensure_ascii=False, separators=(",", ":")).encode("utf-8"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_table_size_and_sample(spark, scale):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    rows = table(spark, data_dir, "members").select(*FIELDS).collect()
    size = jobs.members_size(spark, data_dir).first()
    assert size.row_count == len(rows)
    assert size.bytes == sum(_json_bytes(r) for r in rows)
    for k in (1, 10, len(rows) + 5):
        got = jobs.members_size_sampled(spark, data_dir, k).first()
        sample = sorted(rows, key=lambda r: hashlib.md5(str(r["row_id"]).encode()).hexdigest())[:k]
        assert got.sampled == len(sample)
        assert got.estimate == pytest.approx(sum(_json_bytes(r) for r in sample) * len(rows) / len(sample))
    assert jobs.members_size_sampled(spark, data_dir, len(rows) + 5).first().estimate == size.bytes
