"""Blank-separated sample tables. All files are made up."""

from __future__ import annotations

from cohortstack.sources.sample_text import read_sample_text

SCHEMA = "fid string, iid string, age int, pc1 double"


def test_columns_blanks_and_bad_lines(spark, tmp_path):
    (tmp_path / "a.cov").write_text("\n FID\tIID  AGE PC1 \nf1 007 -9 0.1\n\n  f1\t \t007  -9   0.1\t\n \t\nNa iid x NA NaN\nf3 i3 4\nf4 i4 old 1\nf5 i5 5 1 extra\n")
    (tmp_path / "b.cov").write_text("pc1 sex iid fid\n-1e-7 1 I f\n")
    rows, aside = read_sample_text(spark, str(tmp_path), SCHEMA)
    got = sorted(((r.file[-5:], r.fid, r.iid, r.age, str(r.pc1)) for r in rows.collect()), key=str)
    assert got == [("a.cov", "Na", "iid x", None, "nan"), ("a.cov", "f1", "007", -9, "0.1"), ("a.cov", "f1", "007", -9, "0.1"), ("b.cov", "f", "I", None, "-1e-07")]
    assert {(r.line, r.reason) for r in aside.collect()} == {("f3 i3 4", "field count"), ("f4 i4 old 1", "type"), ("f5 i5 5 1 extra", "field count")}


def test_a_file_of_many_blocks(spark, tmp_path):
    text = "iid fid age pc1\n" + "".join(f"i{i} f {i} 0.5\n" for i in range(5000))
    (tmp_path / "big.cov").write_text(text)
    setting = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(setting, "4096")
    rows, aside = read_sample_text(spark, str(tmp_path / "big.cov"), SCHEMA)
    assert sorted(r.age for r in rows.collect()) == list(range(5000))
    assert aside.count() == 0
    spark.conf.unset(setting)
