"""The file-to-file job: delivered CSV files in, headerless CSV out."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest

from cardflow import schemas
from cardflow.plans.extract import run_extract_job, run_extract_on_lines
from cardflow.sources import csv_files, tables

import brute


def write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


# Made-up delivery files for the test: reordered header, padding, bad values, short and long rows.
CLIENTS_A = (
    "id,first_name,last_name,email,gender,country,phone,birthdate\n"
    "1,Ann,Lee,ann@x.test,F,Poland,555,1990-04-05\n"
    "2,Bo,Ng,bo@x.test,M,\"Corsica, france\",555,4/5/1990\n"
    "\n"
    "3,Cy,Oz,cy@x.test,X,Germany,555,1990-04-05T06:07:08\n"
    "n/a,Di,Po,di@x.test,F,Poland,555,1990-04-05\n"
    "4,Ed,Qu, ed@x.test ,M, France ,555\n"
)
CLIENTS_B = (
    "ID, FIRST_NAME, LAST_NAME, COUNTRY, GENDER, EMAIL, PHONE, BIRTHDATE\n"
    "5,Fa,Ro,POLAND,F,fa@x.test,555,1990-04-05,extra\n"
    "1,Ann,Lee,ann@x.test,F,Poland,555,1990-04-05\n"
)
FINANCIAL_A = (
    "id,cc_t,cc_n,cc_mc,a,ac_t\n"
    "1,visa,0123,EUR,TRUE,M\n"
    "1,jcb,456,PLN,no,L\n"
    "2,mastercard ,9999999999999999999,EUR,false, M\n"
    " 3,visa,789,EUR,true,S\n"
    "4,visa,790,EUR,,XL\n"
    "5,visa,791,EUR,False,XS\n"
    ",visa,792,EUR,true,S\n"
    "99,visa,793,EUR,true,S\n"
)


@pytest.fixture()
def delivered(scratch):
    write_text(f"{scratch}/in/clients/a.csv", CLIENTS_A)
    write_text(f"{scratch}/in/clients/b.csv", CLIENTS_B)
    write_text(f"{scratch}/in/financial/a.csv", FINANCIAL_A)
    return scratch


def test_blank_first_line_is_the_header(spark, delivered):
    # Made-up deliveries whose header line was left blank.
    write_text(f"{delivered}/in/clients/c.csv", "\n6,Gi,Su,gi@x.test,F,Poland,555,1990-04-05\n7,Hu,Ta,hu@x.test,M,France,555,\n")
    write_text(f"{delivered}/in/clients/d.csv", "  \n\n8,Io,Va,io@x.test,F,Poland,555,\n")
    rows = csv_files.read_csv(spark, f"{delivered}/in/clients", schemas.CLIENTS, with_file_name=True).collect()
    assert sorted(r.first_name for r in rows) == ["Ann", "Ann", "Bo", "Cy", "Di", "Ed", "Fa", "Gi", "Hu", "Io"]
    assert {os.path.basename(r.source_file) for r in rows if r.id in (6, 7)} == {"c.csv"}


def test_read_binds_by_position_and_keeps_bad_records(spark, delivered):
    clients = csv_files.read_csv(spark, f"{delivered}/in/clients", schemas.CLIENTS).collect()
    assert len(clients) == 7
    by_name = {r.first_name: r for r in clients}
    assert by_name["Di"].id is None
    assert by_name["Bo"].country == "Corsica, france" and by_name["Bo"].birthdate is None
    assert by_name["Ed"].birthdate is None and by_name["Ed"].country == " France "
    assert by_name["Fa"].email == "POLAND"
    accounts = csv_files.read_csv(spark, f"{delivered}/in/financial", schemas.FINANCIAL).collect()
    numbers = sorted((r.cc_n for r in accounts), key=lambda v: (v is None, v))
    assert numbers[:1] == [123] and None in numbers
    assert {r.a for r in accounts if r.cc_t == "jcb"} == {None}


def test_job_writes_headerless_extract_and_replaces_the_folder(spark, delivered):
    out = f"{delivered}/out"
    write_text(f"{out}/unrelated.txt", "old content\n")
    result = run_extract_job(
        spark, f"{delivered}/in/clients", f"{delivered}/in/financial", out, ["Poland", "France"]
    )
    rows = Counter(tuple(r) for r in result.collect())
    assert rows == Counter(
        {
            (1, "ann@x.test", "Poland", "visa", 123, "EUR", True, "M"): 2,
            (1, "ann@x.test", "Poland", "jcb", 456, "PLN", None, "L"): 2,
            (2, "bo@x.test", "Corsica, france", "mastercard ", None, "EUR", False, " M"): 1,
            (4, " ed@x.test ", " France ", "visa", 790, "EUR", None, "XL"): 1,
        }
    )
    assert not os.path.exists(f"{out}/unrelated.txt")
    assert os.path.exists(f"{out}/_SUCCESS")
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{out}/part-*"))
    assert "id," not in text and "credit_card" not in text


def test_empty_result_leaves_a_complete_empty_output(spark, delivered):
    out = f"{delivered}/out"
    result = run_extract_job(spark, f"{delivered}/in/clients", f"{delivered}/in/financial", out, ["Atlantis"])
    assert result.count() == 0
    assert os.path.exists(f"{out}/_SUCCESS")


@pytest.mark.parametrize("relative", ["in", "in/clients", "."])
def test_refuses_an_output_that_equals_or_contains_an_input(spark, delivered, relative):
    out = os.path.normpath(f"{delivered}/{relative}")
    with pytest.raises(ValueError):
        run_extract_job(spark, f"{delivered}/in/clients", f"{delivered}/in/financial", out)
    assert os.path.exists(f"{delivered}/in/clients/a.csv")


def test_line_tables_and_files_give_the_same_extract(spark, small, scratch):
    lines = tables.feed_lines(spark, small)
    got = Counter(tuple(r) for r in run_extract_on_lines(spark, lines, f"{scratch}/lines").collect())
    raw = brute.load(small, "feed_lines")
    clients = [dict(zip(brute.CLIENT_FIELDS, r[2:])) for r in brute.scan(raw, "clients")]
    accounts = [dict(zip(brute.FIN_FIELDS, r[2:])) for r in brute.scan(raw, "financial")]
    assert got == brute.multiset(brute.extract(clients, accounts, ["Poland", "France"]))


def test_job_with_patterns_and_a_preview(spark, delivered, capsys):
    out = f"{delivered}/out"
    result = run_extract_job(
        spark, f"{delivered}/in/clients", f"{delivered}/in/financial", out, ["^pol", "ance $"],
        regex=True, preview_rows=3,
    )
    assert {r.id for r in result.collect()} == {1, 4}
    assert "credit_card_type" in capsys.readouterr().out


def test_job_refuses_a_bad_pattern_before_writing(spark, delivered):
    out = f"{delivered}/out"
    with pytest.raises(ValueError):
        run_extract_job(spark, f"{delivered}/in/clients", f"{delivered}/in/financial", out, ["("], regex=True)
    assert not os.path.exists(out)


def test_command_line(spark, delivered):
    from cardflow.__main__ import main

    out = f"{delivered}/cli"
    main([
        "--clients_csv", f"{delivered}/in/clients",
        "--financial_csv", f"{delivered}/in/financial",
        "--list_countries", "Poland", "France",
        "--output", out,
    ])
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{out}/part-*"))
    assert text.count("\n") == 6 and "ann@x.test" in text


def test_line_breaks_in_text_survive_the_round_trip(spark, scratch):
    """Made-up text with every kind of line break."""
    rows = [(1, "a\nb"), (2, 'c"\r\n,d'), (3, "e")]
    df = spark.createDataFrame(rows, "id long, note string")
    csv_files.write_csv(df, f"{scratch}/out")
    assert {tuple(r) for r in csv_files.read_headerless(spark, f"{scratch}/out", df.schema).collect()} == set(rows)
