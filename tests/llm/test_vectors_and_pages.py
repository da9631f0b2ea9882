"""Near-duplicate vectors against all pairs, and archives with damage. All rows are made up."""

import gzip
import random
import time

import numpy as np

from ridgeline.llm import vector_dedup, warc


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(300):
        centre = np.random.default_rng(i % 25).normal(size=16)
        rows.append((i, [float(x) for x in centre + rng.normal(size=16) * 0.25], i % 2))
    rows += [(300, rows[0][1], 0), (301, None, 0), (302, [0.0] * 16, 0), (303, rows[0][1], None), (304, [float("nan")] * 16, 0)]
    got = {r.vec_id: r for r in vector_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.float32([r[1] for r in rows[:301]]).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:301]])
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    assert linked.sum() > 400 and len(got) == len(rows)
    component = np.arange(301)
    for _ in range(301):
        component = np.where(linked, component, 999).min(1)
    assert [got[i].n_links for i in range(301)] == (linked.sum(1) - 1).tolist()
    assert [got[i].component_id for i in range(301)] == component.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(301, 305))


def test_archive_round_trip(spark, tmp_path):
    long = "<p>" + "é" * 200
    pages = [(1, "http://a b", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None)]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/a")
    got = {r.record_id.rpartition(":")[2]: r for r in warc.read_archive(spark, f"{tmp_path}/a").collect()}
    assert {i: r.record_type for i, r in got.items()} == {"1": "response", "2": "revisit", "3": "response", "4": "response", "5": "response"}
    assert got["2"].refers_to == got["1"].record_id and got["2"].payload_bytes == got["1"].payload_bytes == 403
    assert bytes(got["1"].payload).decode() == long


def test_damage_costs_only_the_damaged_record():
    def record(i: int) -> bytes:
        return b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <r:%d>\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n" % i

    for one in (record, lambda i: gzip.compress(record(i))):
        first, second, third = one(1), one(2), one(3)
        found = list(warc.salvage(first + second[:-12] + third))
        assert [r["record_type"] for r in found] == ["resource", "gap", "resource"]
        assert (found[1]["offset"], found[1]["length"]) == (len(first), len(second) - 12)


def test_records_of_a_damaged_member_are_recovered():
    def record(i: int) -> bytes:
        body = random.Random(i).randbytes(3000)
        return b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <r:%d>\r\nContent-Length: 3000\r\n\r\n%b\r\n\r\n" % (i, body)

    def found(data: bytes) -> list[str]:
        return [r.get("record_id", r["record_type"]) for r in warc.salvage(data)]

    records = [record(i) for i in range(6)]
    together, last = gzip.compress(b"".join(records)), gzip.compress(record(9))
    assert found(together + last) == [f"r:{i}" for i in (0, 1, 2, 3, 4, 5, 9)]
    # A record that was damaged before it was packed, a member cut short, and one with wrong bytes.
    records[2] = records[2].replace(b"Content-Length: 3000", b"Content-Length: 2999")
    assert found(gzip.compress(b"".join(records)) + last) == ["r:0", "r:1", "r:3", "r:4", "r:5", "gap", "r:9"]
    assert found(together[: len(together) // 2] + last)[:2] == ["r:0", "r:1"]
    assert found(together[: len(together) // 2] + last)[-2:] == ["gap", "r:9"]


def test_reading_time_grows_with_the_archive():
    one = gzip.compress(b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n")

    def seconds(members: int) -> float:
        begun = time.process_time()
        assert sum(1 for _ in warc.salvage(one * members)) == members
        return time.process_time() - begun

    seconds(1000)
    assert seconds(80_000) < 12 * seconds(20_000)
