import html
import io
import re
from collections import Counter, defaultdict
from statistics import fmean
from zipfile import ZipFile, is_zipfile

import pyarrow as pa

from reelwright.operators.facets import Selection
from reelwright.plans import clouds_sql, ingest, lexical_sql, pages, shared_sql
from reelwright.sources.sheets import read_first_sheet
from reelwright.sources.store import StoredSet, StoredTable
from tests.helpers import (
    assert_same_rows,
    read_records,
    collect_dicts,
    run_sql,
    sheet_xml,
    collect_sorted_tuples,
    build_xlsx,
    write_tables,
)


def test_read_first_sheet_parses_cell_types():
    shared_strings_xml = "<si><t>Title</t></si><si><r><t>Two </t></r><r><t>runs_x000D_</t></r><rPh><t>hint</t></rPh></si>"
    rows_xml = """
        <row r="1"><c r="B1" t="s"><v>0</v></c><c r="AA1" t="str"><v>Votes</v></c></row>
        <row r="4"><c r="B4" t="s"><v>1</v></c><c r="AA4"><v>9007199254740993</v></c></row>
        <row r="5"><c r="B5" t="e"><v>#N/A</v></c><c r="AA5"><v>1.5E3</v></c></row>
        <row r="6"><c r="B6" s="1"/></row>"""
    assert list(read_first_sheet(build_xlsx(rows_xml, shared_strings_xml))) == [
        (4, {"Title": ("Two runs\r", False), "Votes": ("9007199254740993", True)}),
        (5, {"Title": None, "Votes": ("1500", True)}),
    ]


def test_load_workbooks_handles_edge_cases(spark, odd_dir, out_dir):
    films_df = ingest.load_workbooks(spark, odd_dir, out_dir)
    assert collect_sorted_tuples(
        films_df.filter("workbook_id = 0").drop(
            "workbook_id", "duration", "director", "plot_summary"
        )
    ) == [
        (2, "1917", 2019, "R", ["", "Drama", "War"], 8.2, ["B", "A", "B"], 50, 119),
        (4, " Text numbers ", None, None, [], None, [], None, None),
        (5, None, 2016, "PG", ["Action"], None, ["Unknown"], None, 121),
    ]
    assert (
        films_df.filter("title = 'Same' AND votes = 7 AND director IS NULL").count()
        == 4
    )
    (unreadable,) = (
        StoredTable(spark, f"{out_dir}/unreadable_workbooks").read().collect()
    )
    assert unreadable.file_name == "1.xlsx" and "BadZipFile" in unreadable.error


def test_load_report_includes_every_workbook(spark, odd_dir):
    report_df = ingest.workbook_load_report(spark, odd_dir)
    assert collect_sorted_tuples(
        report_df.selectExpr("workbook_id", "film_count", "incomplete", "error IS NULL")
    ) == [
        (0, 3, 2, True),
        (1, 0, 0, False),
        (2, 0, 0, True),
        (3, 4, 4, True),
    ]


def test_load_workbooks_from_directory(spark, tmp_path, out_dir):
    workbooks_dir = tmp_path / "workbooks"
    workbooks_dir.mkdir()
    (workbooks_dir / "good.xlsx").write_bytes(
        build_xlsx(sheet_xml([["Title"], ["One"]]))
    )
    # Synthetic case: the sheet XML is truncated after a valid row.
    (workbooks_dir / "bad.xlsx").write_bytes(
        build_xlsx(sheet_xml([["Title"], ["Lost"]]) + "<row><c>")
    )
    (workbooks_dir / "notes.txt").write_text("not a workbook")
    assert collect_sorted_tuples(
        ingest.load_workbooks(spark, str(tmp_path), out_dir).select("title")
    ) == [("One",)]
    (unreadable,) = (
        StoredTable(spark, f"{out_dir}/unreadable_workbooks").read().collect()
    )
    assert unreadable.file_name.endswith("/bad.xlsx")


def parse_rows_with_regex(workbook):
    """Extract titles, plot summaries and votes from a sample workbook without using an XML parser."""

    def strip_markup(markup):
        return html.unescape(re.sub("<[^>]*>", "", markup))

    with ZipFile(io.BytesIO(workbook["content"])) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    shared_strings = [
        strip_markup(item)
        for item in re.findall(
            "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
        )
    ]
    largest_sheet = max(
        (text for name, text in parts.items() if "worksheets/" in name), key=len
    )
    cells_by_row = defaultdict(dict)
    for column, row, attrs, body in re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>]*)>(.*?)</c>', largest_sheet, re.S
    ):
        value = strip_markup(body) if attrs else strip_markup(body).removesuffix(".0")
        cells_by_row[int(row)][column] = (
            shared_strings[int(value)] if '"s"' in attrs else value
        )
    header = {name: column for column, name in cells_by_row.pop(1).items()}
    for row_no, cells in cells_by_row.items():
        yield workbook["workbook_id"], row_no, *(
            cells.get(header[name]) for name in ("Title", "Plot_Summary", "Votes")
        )


def test_sample_workbooks_match_regex_parser(spark, sample_dir):
    readable_workbooks = [
        workbook
        for workbook in read_records(sample_dir, "workbooks")
        if is_zipfile(io.BytesIO(workbook["content"]))
    ]
    films_df = ingest.load_workbooks(spark, sample_dir)
    actual_df = films_df.selectExpr(
        "workbook_id", "row_no", "title", "plot_summary", "string(votes)"
    )
    assert collect_sorted_tuples(actual_df) == sorted(
        row
        for workbook in readable_workbooks
        for row in parse_rows_with_regex(workbook)
    )


def load_all_and_filtered_films(spark, data_dir):
    films = collect_dicts(ingest.load_workbooks(spark, data_dir))
    return films, [
        f
        for f in films
        if f["year"] in range(2016, 2024) and {"Drama", "Action"} & set(f["genres"])
    ]


def group_films_by(films, field):
    groups = defaultdict(list)
    for film in films:
        for label in film[field] if isinstance(film[field], list) else [film[field]]:
            groups[label].append(film)
    return {str(label): group for label, group in groups.items() if label is not None}


def mean(films, field):
    values = [film[field] for film in films if film[field] is not None]
    return fmean(values) if values else None


def get_top_bars(bars, limit=None):
    return sorted(
        bars, key=lambda bar: (bar[1] is None, -round(bar[1] or 0, 6), bar[0])
    )[:limit]


def panels_to_rows(panels):
    return [
        {
            "panel": panel,
            "pos": pos,
            "label": label,
            "value": None if value is None else float(value),
        }
        for panel, bars in panels.items()
        for pos, (label, value) in enumerate(bars, 1)
    ]


def test_overview_page(spark, data_dir, out_dir):
    films, filtered_films = load_all_and_filtered_films(spark, data_dir)
    metrics = {
        "total_movies": len(filtered_films),
        "unique_mpaa": len(group_films_by(filtered_films, "mpaa")),
        "mean_minutes": mean(filtered_films, "minutes"),
        "mean_rating": mean(filtered_films, "rating"),
        "unique_genres": len(group_films_by(films, "genres")),
        "unique_directors": len(group_films_by(films, "director")),
        "unique_stars": len(group_films_by(films, "stars")),
    }
    panels = {
        "metric": metrics.items(),
        "movies_by_year": [
            (year, len(group))
            for year, group in group_films_by(filtered_films, "year").items()
        ],
        "rating_by_year": [
            (year, mean(group, "rating"))
            for year, group in group_films_by(filtered_films, "year").items()
        ],
        "top_stars": get_top_bars(
            Counter(
                s for film in films for s in film["stars"] if s != "Unknown"
            ).items(),
            5,
        ),
        "top_genres": get_top_bars(
            Counter(genre for film in films for genre in film["genres"]).items(), 5
        ),
    }
    expected = [
        {name: row[name] for name in ("panel", "label", "value")}
        for row in panels_to_rows(panels)
    ]
    assert_same_rows(
        collect_dicts(pages.overview_page(spark, data_dir, out_dir)), expected
    )

    texts = [
        {"cloud": name, "text": film[name]}
        for film in filtered_films
        for name in ("director", "plot_summary")
    ]
    expected_clouds = run_sql(
        data_dir,
        f"WITH {clouds_sql.CLOUDS} FROM clouds",
        texts=pa.Table.from_pylist(texts),
    )
    assert_same_rows(
        collect_dicts(StoredTable(spark, f"{out_dir}/word_clouds").read()),
        expected_clouds,
    )


def test_insights_page(spark, data_dir):
    films, filtered_films = load_all_and_filtered_films(spark, data_dir)
    durations = [
        film["minutes"] for film in filtered_films if film["minutes"] is not None
    ]
    band_counts = Counter(
        "short" if minutes < 90 else "long" if minutes > 120 else "middle"
        for minutes in durations
    )
    votes_by_director = {
        name: sum(film["votes"] or 0 for film in group)
        for name, group in group_films_by(filtered_films, "director").items()
    }
    rating_by_genre = {
        genre: mean(group, "rating")
        for genre, group in group_films_by(films, "genres").items()
    }
    panels = {
        "top_mpaa": get_top_bars(
            [
                (mpaa, len(group))
                for mpaa, group in group_films_by(filtered_films, "mpaa").items()
            ],
            5,
        ),
        "minutes_by_mpaa": get_top_bars(
            [
                (mpaa, mean(group, "minutes"))
                for mpaa, group in group_films_by(filtered_films, "mpaa").items()
            ]
        ),
        "top_rated_genres": get_top_bars(rating_by_genre.items(), 10),
        "duration_bands": [
            (band, band_counts[band]) for band in ("short", "middle", "long")
        ],
        "top_directors": get_top_bars(votes_by_director.items(), 10),
        "top_titles": get_top_bars(
            [
                (film["title"], film["votes"])
                for film in filtered_films
                if film["title"] is not None
            ],
            10,
        ),
    }
    assert_same_rows(
        collect_dicts(pages.insights_page(spark, data_dir)), panels_to_rows(panels)
    )


def test_empty_selection_preserves_global_metrics(spark, odd_dir):
    metrics_df = pages.overview_page(
        spark, odd_dir, selection=Selection(years=[])
    ).filter("panel = 'metric'")
    metrics = dict(metrics_df.select("label", "value").collect())
    assert (
        metrics["total_movies"],
        metrics["mean_rating"],
        metrics["unique_genres"],
    ) == (0, None, 5)


def test_recommendation_page(spark, data_dir):
    sql = f"""
        WITH texts AS (
            SELECT {{'workbook_id': workbook_id, 'row_no': row_no}} AS id, title,
                concat_ws(' ', title, array_to_string(genres || stars, ' '), director, plot_summary) AS text
            FROM loaded
        ),
        {shared_sql.TFIDF}, {lexical_sql.SCORES}
        SELECT rank, unnest(movie_id), title, score FROM answers"""
    form_rows = [
        {"search_id": 0, "pos": pos, "text": text}
        for pos, text in enumerate(pages.DEFAULT_FORM.values())
        if text
    ]
    films_arrow = ingest.load_workbooks(spark, data_dir).toArrow()
    expected = run_sql(
        data_dir, sql, loaded=films_arrow, valid=pa.Table.from_pylist(form_rows)
    )
    assert len(expected) == 5
    assert_same_rows(
        collect_dicts(pages.recommendation_page(spark, data_dir)), expected
    )


def test_year_and_votes_are_truncated_to_integers_or_null_on_overflow(spark, tmp_path):
    cells = [
        ["Year", "Votes"],
        [12.7, -12.7],
        [1e-5, 2**63 - 1],
        [2**31 - 0.5, 2**63],
        [2**31, "7"],
    ]
    data_dir = write_tables(
        tmp_path,
        workbooks=[{"workbook_id": 1, "content": build_xlsx(sheet_xml(cells))}],
    )
    films_df = ingest.load_workbooks(spark, data_dir).select("row_no", "year", "votes")
    assert collect_sorted_tuples(films_df) == [
        (2, 12, -12),
        (3, 0, 2**63 - 1),
        (4, 2**31 - 1, None),
        (5, None, None),
    ]


def test_export_round_trips_special_text_quarantines_invalid_films_and_overwrites(
    spark, tmp_path, out_dir
):
    titles = [
        "7341",
        "=1+1",
        " a\r\n\tb ",
        "<&amp;>",
        "_x0041_x000D_",
        "Ёж 😀",
        "😀" * 16_383 + "!",
    ]
    common_fields = {"genres": "", "plot_summary": "", "votes": 2**63 - 1}
    movies = [
        {"movie_id": n, "title": title, **common_fields}
        for n, title in enumerate([*titles, "😀" * 16_384, "a\x0bb"])
    ]
    data_dir = write_tables(tmp_path, movies=movies)
    for _ in range(2):
        exported_df = ingest.export_workbooks(spark, data_dir, out_dir).select(
            "title", "genres", "plot_summary", "votes"
        )
        assert collect_sorted_tuples(exported_df) == [
            (title, [], None, 2**63 - 1) for title in sorted(titles)
        ]
    quarantined_df = StoredSet(spark, f"{out_dir}/export").current().read("set_aside")
    assert collect_sorted_tuples(quarantined_df) == [
        (7, "title", "too long"),
        (8, "title", "forbidden character"),
    ]
