"""Holdout files with columns in any order. All files and their faults are made up for the tests."""

import pytest
from starcast.jobs.loading import load_pairs_by_header
from starcast.sources.named_columns import MissingColumn, read_pairs_by_header
from starcast.sources.store import Store
from tests.support import collect_tuples


def write_files(directory, **contents):
    directory.mkdir(exist_ok=True)
    for name, text in contents.items():
        (directory / f"{name}.csv").write_bytes(text.encode())
    return str(directory)


def test_resolves_columns_from_each_file_header(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in 100%",
        a='user_id,business_id,stars,seq\n u1 ,é😀,4.5,7\n"a,""b""","two\nlines\rand\\",NaN,8\n,"",1e1,x\n',
        b='\ufeff"note, long",stars,"business_id",User_id,user_id\r\n"fine, thanks",2,b,no,u\r\nshort\r\n',
        c="business_id,user_id,user_id\n#b,first,second,extra,fields,beyond,any,header",
        d="user_id,business_id\n",
        e="",
    )
    pairs_df = read_pairs_by_header(spark, input_dir)
    assert collect_tuples(pairs_df.drop("file_name", "header")) == [
        (1, 7, " u1 ", "é😀", 4.5),
        (2, 8, 'a,"b"', "two\nlines\rand\\", None),
        (3, None, None, None, 10.0),
        (4, None, "u", "b", 2.0),
        (5, None, None, None, None),
        (6, None, "first", "#b", None),
    ]
    assert (
        pairs_df.filter("line_id = 4").first().header
        == '"note, long",stars,"business_id",User_id,user_id'
    )


def test_missing_id_column_raises_with_file_name_and_preserves_previous_load(
    spark, tmp_path, output
):
    load_pairs_by_header(
        spark, write_files(tmp_path / "in", good="business_id,user_id\nb,u\n"), output
    )
    with pytest.raises(
        MissingColumn, match=r"faulty\.csv starts with 'user_id, business_id'"
    ):
        load_pairs_by_header(
            spark,
            write_files(tmp_path / "in", faulty="user_id, business_id\nu,b\n"),
            output,
        )
    assert Store(spark, output).read("pairs").count() == 1
