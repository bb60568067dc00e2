"""A small catalogue of edge-case rows. All names and texts, including the malformed ones, are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import cycle

import numpy as np

from tests.helpers import result_item_html, sheet_xml, build_xlsx

NAN, INFINITY = float("nan"), float("inf")

_BASE_FILM = {
    "year": 2019,
    "duration": "1h 45min",
    "mpaa": "R",
    "genres": "Drama",
    "rating": Decimal("7.0"),
    "director": "Quillon Marrowdeep",
    "stars": "Velmira Tandrosk",
    "plot_summary": "A pilot repairs the space station",
    "votes": 10,
}

_MOVIE_OVERRIDES = [
    {},
    {},
    {"title": None},
    {"title": None, "votes": 3},
    {"title": ""},
    {"title": " padded ", "director": "  ", "plot_summary": "\tonly a tab"},
    {"title": "Café", "stars": "Zoë Ode, zoë ode, ZOË ODE"},
    {"title": "Café", "stars": "Zoë Ode,Zoë Ode"},
    {"title": "Ａ wide", "votes": 99},
    {"title": "🎬 ナオ Фильм", "votes": 99},
    {"genres": None},
    {
        "genres": "",
        "stars": "",
        "director": "",
        "mpaa": "",
        "plot_summary": "",
        "duration": "",
    },
    {"genres": "Drama, War,Drama", "stars": "Ann, Jr.,  Ann ,,"},
    {"genres": " Musical ,\tMusic", "mpaa": "All", "year": 0},
    {
        "genres": "Sci-Fi, Action",
        "stars": "Osric Pellunder, Velmira Tandrosk",
        "year": 2021,
    },
    {
        "genres": "Music",
        "year": None,
        "rating": None,
        "mpaa": None,
        "duration": None,
        "director": None,
        "stars": None,
    },
    {"genres": "Noir", "rating": None, "mpaa": "Unrated", "year": 999},
    {"mpaa": "unrated", "rating": Decimal("7.5"), "year": -5, "duration": "PG-13"},
    {"mpaa": "Unknown", "stars": "Unknown", "votes": 2**40},
    {"plot_summary": None},
    {"votes": None},
    {
        "plot_summary": "Cats cat CAT'S cats boss bos 1999 1999's 3d it's o'clock dogs' x's's _ s",
        "year": 2024,
    },
    {
        "plot_summary": "road trips and road 66 trip, the bye bye. " * 40
        + "thief casino " * 900,
        "year": 2023,
    },
    *(
        {"duration": text}
        for text in (
            "2h",
            "45min",
            "1h 45m",
            "45m",
            "1h45min",
            "2h\n",
            "90min\n",
            "12345h",
            " 2h",
        )
    ),
    *(
        {"duration": text, "year": 2020}
        for text in ("89min", "1h 30min", "2h 0min", "2h 1min")
    ),
]

MOVIES = [
    {"movie_id": 7 * n - 20, "title": f"Film {n}", **_BASE_FILM, **overrides}
    for n, overrides in enumerate(_MOVIE_OVERRIDES)
]

_BASE_RECORD = {
    **_BASE_FILM,
    "year": "2019",
    "rating": 7.0,
    "votes": "10",
    "title_type": "feature",
    "release_date": date(2020, 1, 1),
    "languages": ["en"],
}

_RECORD_OVERRIDES = [
    {"title": "Film 0"},
    {"title": "Film 1", "rating": NAN, "votes": "11"},
    {"title": "Twice", "votes": "(1.2K)", "scraped_at": datetime(2024, 12, 30)},
    {"title": "Twice", "votes": "5", "scraped_at": datetime(2024, 10, 6)},
    {
        "title": "twice",
        "rating": 7.25,
        "year": "2019 ",
        "scraped_at": datetime(2024, 12, 1),
    },
    {"title": None, "genres": None, "stars": None, "languages": None},
    {"title": "", "genres": "", "plot_summary": "", "votes": "", "year": " "},
    {"year": "TBA", "votes": "1,234", "rating": 810.0, "languages": ["EN", None]},
    {"year": "2147483648", "votes": "9223372036854775808", "rating": INFINITY},
    {"year": "2019\n", "votes": "+5", "rating": 99.95},
    {"year": "٢٠١٩", "votes": "007", "rating": 99.94},
    {"rating": 6.85, "stars": "New Star, Ann,", "release_date": date(2024, 10, 5)},
    {"rating": 6.5, "release_date": date(2012, 12, 31), "director": None},
    {"rating": None, "year": "2001", "title": "🎬" * 255, "mpaa": "x" * 11},
    {"title": "t" * 256, "title_type": "short", "scraped_at": datetime(2024, 11, 3, 1)},
]

_RECORDS = [
    {
        "record_id": 7 * n - 20,
        "scraped_at": datetime(2024, 10, 5) + timedelta(days=6 * n),
        "title": f"Record {n}",
        **_BASE_RECORD,
        **overrides,
    }
    for n, overrides in enumerate(_RECORD_OVERRIDES)
]

_PAGES = [
    "<script>'<li class=\"ipc-metadata-list-summary-item\">'</script><ul>"
    + result_item_html(
        "Tom &amp; <i>Jo</i>",
        genres=["Drama", "War"],
        directors=["Dee", "Eve"],
        stars=["Dee", "Eve", "Sam"],
    )
    + '<!-- <li class="ipc-metadata-list-summary-item"> --><li class="ipc-metadata-list-summary-item__c">no</li>'
    + '<li class="wide ipc-metadata-list-summary-item"><img src="x">'
    + result_item_html(
        "Shifted",
        facts=["2021", "Unrated"],
        rating="n/a",
        plot=" two&nbsp;\n lines <br>end",
        votes="(1.2K)",
    )
    + "</ul>",
    None,
    "<h1>503</h1><p>Try later",
    "<ul>"
    + result_item_html("Shifted")
    + result_item_html("Film 0")
    + result_item_html("", facts=["TBA", "2h", "Unrated"], rating="7.25").removesuffix(
        "</div></div></li>"
    ),
]

_HEADER = "Title Year MPAA Genres Rating Director Stars Plot_Summary Votes Duration_In_Minutes".split()

_FULL_WORKBOOK = build_xlsx(
    sheet_xml(
        [
            _HEADER,
            [
                1917.0,
                2019,
                "R",
                "War, Drama\t, War,",
                8.2,
                "Quillon Marrowdeep",
                "B, A,B",
                "A thief",
                50,
                "119min",
            ],
            [None, None],
            [
                " Text numbers ",
                "2020",
                None,
                None,
                "7.1",
                None,
                None,
                None,
                "many",
                "Unknown",
            ],
            [
                None,
                2016,
                "PG",
                "Action",
                None,
                "Unknown",
                "Unknown",
                "casino map",
                None,
                121,
            ],
        ]
    )
)

_WORKBOOKS = [
    _FULL_WORKBOOK,
    _FULL_WORKBOOK[: len(_FULL_WORKBOOK) // 2],
    build_xlsx(sheet_xml([_HEADER])),
    build_xlsx(
        sheet_xml(
            [
                ["Votes", "Genres", "Title", "Year"],
                *([7, "Drama, Crime", "Same", 2023],) * 4,
            ]
        )
    ),
]

_FILM_METRICS = zip(
    cycle([1.0, 1.5, 9.99, 10.0, 10.5, 0.5, NAN, None, 7.25]),
    cycle(
        [
            "0",
            "15",
            "239",
            "240",
            "241",
            "Unknown",
            None,
            "1234567890",
            " 90",
            "90\n",
            "105",
        ]
    ),
    cycle(
        [
            "pilot station orbit",
            "thief casino",
            None,
            "",
            "the and",
            "pilot thief",
            "rival",
            "pilot pilot map",
        ]
    ),
    cycle(["Space War", "Space War", None, "", "The Map", "Casino Space Space"]),
)

_WORDS = "pilot station orbit space thief casino map road cat repairs".split()
_VECTORS = np.random.default_rng(1).normal(size=(len(_WORDS), 384)) / 5


def _make_search(*conditions):
    return [{"field": field, "text": text} for field, text in conditions]


_SEARCHES = [
    _make_search(("Genres", "Sci-Fi, Action"), (" plot summary ", "A pilot in orbit")),
    _make_search(("STARS", "Ann"), ("stars", "Ann Bo"), ("Year", "2019")),
    _make_search(("Title", "the and"), ("Genres", "Drama"), ("Plot_Summary", "")),
    _make_search(("Director", "Quillon")),
    _make_search(("Title", "  ")),
    _make_search(("Title", ""), (None, "space"), ("Stars", None)),
    _make_search(
        ("Plot_Summary", "thief"),
        ("\tplot_summary", "rival casino"),
        ("Plot-Summary", "map"),
    ),
    [None, *_make_search(("Plot_Summary", "unheard words"))],
    [],
    None,
]

_SELECTIONS = [
    (["All"], ["All"], ["All"]),
    (["All", "2019"], ["R", "All"], ["Music"]),
    (["2020", "2020", None, "0"], ["R", "R", ""], ["Drama", "War", "Drama", None]),
    (["2019"], ["Not Rated", ""], ["All"]),
    (["02019"], ["All"], ["All"]),
    (["All"], ["Unrated"], ["All"]),
    (["All"], ["All"], [None]),
    ([], ["All"], ["All"]),
    (["All"], None, ["All"]),
    (["All"], ["All"], None),
]

_GENRES = {1: "Drama", 2: "Sci-Fi", 3: "", 4: None, 5: "Unused"}
_STARS = {
    1: "Ann",
    2: "Bo",
    3: "Velmira Tandrosk",
    4: "Unknown",
    5: "",
    6: None,
    7: "ann",
    40: "Solo",
}
_GENRE_LINKS = [
    *((film_id, 1) for film_id in range(1, 12)),
    (1, 1),
    (1, 2),
    (2, 2),
    (3, 3),
    (4, 4),
    (13, 4),
    (5, 77),
]
_STAR_LINKS = [
    (1, 1),
    (1, 2),
    (1, 2),
    (1, 3),
    (2, 1),
    (2, 2),
    (3, 3),
    (3, 4),
    (3, 5),
    (3, 6),
    (3, 7),
    (4, 40),
    (5, 77),
]
_ORPHANED_LINKS = [(99, 1), (99, 7), (98, 77), (None, 1), (6, None)]

TABLES = {
    "movies": MOVIES,
    "scraped_records": _RECORDS + _RECORDS[1:4] + _RECORDS[1:2],
    "listing_pages": [
        {
            "page_id": n,
            "url": "https://example.com/films",
            "fetched_at": datetime(2024, 10, 5),
            "html": _PAGES[n],
        }
        for n in (3, 0, 1, 2, 0)
    ],
    "workbooks": [
        {"workbook_id": n, "file_name": f"{n}.xlsx", "content": content}
        for n, content in enumerate(_WORKBOOKS)
    ],
    "films": [
        {
            "films_id": n,
            "votes": n % 3 or None,
            **dict(zip(("rating", "minutes", "plot_summary", "title"), values)),
        }
        for n, values in zip(range(1, 23), _FILM_METRICS)
    ],
    "films_genres": [
        {"films_genres_id": n, "films_id": film_id, "genre_id": genre_id}
        for n, (film_id, genre_id) in enumerate(_GENRE_LINKS + _ORPHANED_LINKS)
    ],
    "films_stars": [
        {"films_stars_id": n, "films_id": film_id, "star_id": star_id}
        for n, (film_id, star_id) in enumerate(_STAR_LINKS + _ORPHANED_LINKS)
    ],
    "genre_names": [{"genre_id": n, "genre": name} for n, name in _GENRES.items()],
    "star_names": [{"star_id": n, "star": name} for n, name in _STARS.items()],
    "lexicon": [
        *({"word": word, "is_stop": True} for word in ("a", "the", "and", "in", "it")),
        *(
            {"word": word, "is_stop": False, "vector": list(vector)}
            for word, vector in zip(_WORDS, _VECTORS)
        ),
        {"word": "rival", "is_stop": False, "vector": list(-_VECTORS[0])},
        {"word": "words", "is_stop": False},
    ],
    "searches": [
        {"search_id": n, "saved_at": datetime(2024, 10, 5), "conditions": search}
        for n, search in enumerate(_SEARCHES)
    ],
    "dashboard_filters": [
        {"filter_id": n, "years": years, "mpaas": mpaas, "genres": genres}
        for n, (years, mpaas, genres) in enumerate(_SELECTIONS)
    ],
    "relevance_labels": [
        {"label_id": 0, "search_id": 0, "films_id": 1, "grade": 2},
        {"label_id": 1},
    ],
}
