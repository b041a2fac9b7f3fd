"""Reading quote files from disk into the quote-line table."""

from __future__ import annotations

import os

from tickerframe.sources.quote_files import parse_quote_lines, read_quote_files


def test_files_on_disk_become_numbered_lines(spark, scratch_dir):
    root = os.path.join(scratch_dir, "quotes")
    os.makedirs(os.path.join(root, "store"))
    os.makedirs(os.path.join(root, "landing", "run-7"))
    # Made-up quote files: CRLF endings, no final newline, an empty file, symbols needing care.
    files = {
        "store/^IDX": "Date,Open,High,Low,Close,Volume,Adj Close,0\r\n2020-01-02,1,1,1,1,100,1,0\r\n",
        "store/A+B": "Date,Open,High,Low,Close,Volume,Adj Close,0\n2020-01-02,2,2,2,2,100,2,0\n\n2020-01-01,3,3,3,3,100,3,1",
        "store/0005": "",
        "landing/run-7/X.L": "Date,Open,High,Low,Close,Volume,Adj Close\n2020-01-03,4,4,4,4,100,4\n",
    }
    for rel, text in files.items():
        with open(os.path.join(root, rel), "w", newline="") as fh:
            fh.write(text)
    lines = read_quote_files(spark, root)
    got = sorted((r["file_path"], r["line_no"], r["value"]) for r in lines.collect())
    assert got == [
        ("landing/run-7/X.L", 1, "Date,Open,High,Low,Close,Volume,Adj Close"),
        ("landing/run-7/X.L", 2, "2020-01-03,4,4,4,4,100,4"),
        ("store/A+B", 1, "Date,Open,High,Low,Close,Volume,Adj Close,0"),
        ("store/A+B", 2, "2020-01-02,2,2,2,2,100,2,0"),
        ("store/A+B", 3, ""),
        ("store/A+B", 4, "2020-01-01,3,3,3,3,100,3,1"),
        ("store/^IDX", 1, "Date,Open,High,Low,Close,Volume,Adj Close,0\r"),
        ("store/^IDX", 2, "2020-01-02,1,1,1,1,100,1,0\r"),
    ]
    parsed = {(r["ticker"], str(r["date"])) for r in parse_quote_lines(lines).collect()}
    assert parsed == {("X.L", "2020-01-03"), ("A+B", "2020-01-02"), ("A+B", "2020-01-01"), ("^IDX", "2020-01-02")}
