import datetime

from platewatch import cli
from platewatch.plans.catalog import jobs
from tests.support import to_csv_bytes, make_inspection_row


def test_csv_ingest_to_search_end_to_end(spark, tmp_path, capsys):
    rows = [
        make_inspection_row(1, "10-03-2024", dba="Café Roma", boro="Queens"),
        make_inspection_row(2, dba="Deli"),
    ]
    (tmp_path / "export.csv").write_bytes(to_csv_bytes(rows))
    (tmp_path / "neighborhoods.json").write_text('{"AS01": "Astoria"}')
    folder = str(tmp_path)
    cli.main(["ingest", f"{folder}/export.csv", "--target", folder])
    cli.main(["build_restaurants", folder, "--target", folder])
    capsys.readouterr()
    cli.main(["search_restaurants", folder, "--search", "café", "--limit", "all"])
    stdout = capsys.readouterr().out
    assert "Café Roma" in stdout and "40.7282" in stdout and "Deli" not in stdout

    cli.main(
        ["filter_borough", folder, "--borough", "queens", "--output", f"{folder}/found"]
    )
    assert [row.dba for row in spark.read.parquet(f"{folder}/found").collect()] == [
        "Café Roma"
    ]


def test_option_types_match_job_parameter_types():
    parse = cli.build_parser().parse_args
    assert parse(
        ["overdue_restaurants", "x", "--as-of", "2024-02-29"]
    ).as_of == datetime.date(2024, 2, 29)
    args = parse(["clean_inspections", "x", "--strict", "--markers", "?", "none"])
    assert (args.strict, args.markers, args.target) == (True, ["?", "none"], None)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in jobs())
