import hashlib

from parcelbook.llm.web_archive import Reader, archive, capture_key, read_captures


def test_keys_sort_by_reversed_host():
    assert capture_key("https://A.b.org/x y?q=1#top", 0).startswith("org,b,a)/x%20y?q=1 0")
    assert capture_key("http://a.org/1", 2) < capture_key("http://a.org/1", 10) < capture_key("http://b.a.org/0", 1)


def test_every_page_is_read_back(spark):
    long, short = "é" * 60, "x" * 99
    pages = [(5, "http://a.org/1", long), (3, "http://b.org/1\t2\r\n", long), (9, None, long), (4, "u", short), (2, "u", short), (1, "", None), (8, "http://ü.org/", "\r\n\r\n" * 40), (-7, "http://a.org/1", "")]
    pages += [(100 + i, f"http://h{i % 7}.net/{i}", f"page {i} " * 20) for i in range(2500)]
    table = spark.createDataFrame([*pages, (None, "n", "n")], "page_id long, url string, html string").selectExpr("*", "'x' AS key")
    folder, parts = archive(table)
    got = {r.page_id: tuple(r)[1:] for r in read_captures(table, folder, parts).collect()}
    want = {}
    for i, _, html in pages:
        data = (html or "").encode()
        first = min(j for j, _, h in pages if h == html)
        again = len(data) >= 100 and first != i
        want[i] = (len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first if again else None)
    assert got == want
    reader = Reader(folder, parts)
    assert reader.find(capture_key("http://a.org/2", 5)) is None and reader.find("") is None
    assert reader.find(capture_key("http://b.org/1\t2\r\n", 3))["payload"].decode() == long
    none = table.limit(0)
    assert read_captures(none, *archive(none)).count() == 0
