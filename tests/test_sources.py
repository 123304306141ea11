"""Readers of text files, on small files made up for the test."""

from lumenstat.sources.csv import read_csv_table
from lumenstat.sources.text import read_delimited, read_split_fixed


def test_csv_with_dotted_headers_and_null_tokens(spark, tmp_path):
    (tmp_path / "lots.csv").write_text(
        'X,Owner.1,Total.Cup.Points\n1,"a ""b"", \\c\nd",80.25\n2,"",n/a\n3, ,1\n4,NA,\n', encoding="utf-8")
    table = read_csv_table(spark, str(tmp_path / "lots.csv"), {"x": "long", "total_cup_points": "double"})
    assert table.dtypes == [("x", "bigint"), ("owner_1", "string"), ("total_cup_points", "double")]
    assert [tuple(r) for r in table.orderBy("x").collect()] == [
        (1, 'a "b", \\c\nd', 80.25), (2, None, None), (3, None, 1.0), (4, "NA", None)]


def test_text_with_long_separators(spark, tmp_path):
    (tmp_path / "ratings.dat").write_text("1::7::4.5::100\n2::7::3::200\n")
    rows = read_delimited(spark, str(tmp_path / "ratings.dat"), "user_id long, movie_id long, rating double, epoch_s long")
    assert [tuple(r) for r in rows.orderBy("user_id").collect()] == [(1, 7, 4.5, 100), (2, 7, 3.0, 200)]
    (tmp_path / "films.dat").write_text("7::Made: Up::Again (1999)::Drama|Comedy\n8::Short\n")
    films = read_split_fixed(spark, str(tmp_path / "films.dat"), ["id", "title", "rest"])
    assert [tuple(r) for r in films.orderBy("id").collect()] == [("7", "Made: Up", "Again (1999)::Drama|Comedy"), ("8", "Short", "")]
