import base64
import hashlib
import io
import zipfile

from enrichlake.llm import web_archive as wa


def test_pages_round_trip(spark, odd_texts):
    pages = [(i, f"http://h/{i}", t) for i, t in enumerate(odd_texts)] + [(40, None, odd_texts[8]), (None, "a b\r\nc", "one"), (None, "u", "alone"), (None, "u", "alone")]
    pages += [pages[8], (8, "other", "different")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = wa.read_archives(wa.write_archives(df)).collect()
    data = {i: (t or "").encode() for i, (_, _, t) in enumerate(pages)}
    digest = lambda b: base64.b32encode(hashlib.sha1(b).digest()).decode()
    first = {}
    for i, (page, _, _) in enumerate(pages):
        if page is not None:
            first[data[i]] = min(page, first.get(data[i], page))
    assert sorted((str(r.page_id), r.payload_bytes, r.payload_digest) for r in got) == sorted((str(p[0]), len(data[i]), digest(data[i])) for i, p in enumerate(pages))
    assert sum(r.record_type == "response" for r in got) == len(set(data.values()))
    by_digest = {digest(k): v for k, v in first.items()}
    for r in got:
        assert r.refers_to == (by_digest.get(r.payload_digest) if r.record_type == "revisit" else None)
        assert r.record_type == "revisit" or digest(r.payload) == r.payload_digest
    assert wa.read_archives(wa.write_archives(df.limit(0))).count() == 0
    assert all(r.record_type == "response" for r in wa.read_archives(wa.write_archives(df, least_bytes=10**6)).collect())


def test_directories_of_other_writers():
    """Plain and ZIP64 packages, with comments and members that are compressed."""
    for wide in (False, True):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as z:
            z.comment = b"made up for the test"
            z.writestr("packed", b"x" * 99, zipfile.ZIP_DEFLATED)
            with z.open("stored", "w", force_zip64=wide) as m:
                m.write(b"hello")
        raw = out.getvalue()
        if wide:  # the same directory, told by a ZIP64 end record
            end = raw.rfind(b"PK\5\6")
            count, size, start = (int.from_bytes(raw[end + a : end + b], "little") for a, b in ((10, 12), (12, 16), (16, 20)))
            record = b"PK\6\6" + (44).to_bytes(8, "little") + bytes(12) + b"".join(v.to_bytes(8, "little") for v in (count, count, size, start))
            locator = b"PK\6\7" + bytes(4) + end.to_bytes(8, "little") + (1).to_bytes(4, "little")
            raw = raw[:end] + record + locator + b"PK\5\6" + bytes(4) + b"\xff" * 12 + raw[end + 20 :]
        found = wa.members(io.BytesIO(raw), len(raw))
        at, n = found["stored"]
        assert raw[at : at + n] == b"hello" and "packed" not in found
