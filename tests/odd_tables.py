"""Small input tables of edge-case rows. All content, including the malformed text, is synthetic test data."""

import json
import random
from datetime import datetime, timedelta

import numpy as np

from tests import pictures

NAN, INF = float("nan"), float("inf")
SAMPLE_TIMESTAMP = datetime(2024, 3, 10, 2, 30)
BASE_URL = "https://kb.example.org/data/"

RED_PIXEL_PNG = pictures.png(np.array([[[255, 0, 0]]]))
STRIPED_JPEG = pictures.build_grayscale_jpeg(
    [10, 200, 200],
    tags=pictures.exif([(272, b"Cam \xe9 \0x"), (274, 6), (306, b"2021:01:02\0")]),
)
NOISE_BMP = pictures.bmp(pictures.noise(5, 3))


def make_query_reply(variables: list[str], *results: tuple) -> str:
    bindings = [
        {
            name: {"type": "literal", "value": value}
            for name, value in zip(variables, result)
            if value is not None
        }
        for result in results
    ]
    return json.dumps(
        {"head": {"vars": variables}, "results": {"bindings": bindings}, "extra": [1]}
    )


def make_history_reply(**pages: list[tuple] | None) -> str:
    def make_page(revisions):
        keys = ("revid", "timestamp", "comment")
        return (
            {"title": "t"}
            if revisions is None
            else {"revisions": [dict(zip(keys, entry)) for entry in revisions]}
        )

    return json.dumps(
        {
            "query": {
                "pages": {key: make_page(revisions) for key, revisions in pages.items()}
            }
        }
    )


def _make_reply_rows() -> list[tuple]:
    software_vars = ["softwareLabel", "year"]
    country_vars = ["countryLabel", "year", "population"]
    articles_body = make_query_reply(
        ["title", "subjectLabel", "year"],
        *[
            ("a", "x", "2011"),
            ("a", "x", "2011"),
            ("b", "X", "2011"),
            ("c", "x", "2010"),
            (None, "x", "2012"),
        ],
        *[(f"t{i}", f"s{i % 12}", "2020") for i in range(14)],
    )
    image_rows = [
        (f"http://h/{path}",)
        for path in (
            "dot.png",
            "new.jpg",
            "m/new.jpg?w=1",
            "loop",
            "",
            "gone.png",
            "a+b%20%C3%A9%zz.bmp",
        )
    ]
    responses = [
        (
            "software",
            make_query_reply(
                software_vars,
                ("A", "1999"),
                ("A", "0987"),
                ("a", "1999"),
                ("", "1"),
                ("B", "19999"),
            ),
        ),
        (
            "software",
            make_query_reply(
                software_vars,
                ("C", "1999\n"),
                ("D", "١٩٩٩"),
                (None, "2000"),
                ("E", None),
            ),
        ),
        ("software", make_query_reply(software_vars, ("trailing", "1950")) + " x"),
        (
            "software",
            make_query_reply(software_vars, ("cut", "1951"), ("off", "1952"))[:-18],
        ),
        (
            "software",
            make_query_reply(software_vars, ("single", "1953")).replace('"', "'"),
        ),
        ("software", make_query_reply(["Year", "year", "year"], ("1", "2"))),
        (
            "software",
            make_query_reply(software_vars, ("headless", "1954")).replace(
                '{"vars"', '7, "x": {"vars"'
            ),
        ),
        (
            "software",
            make_query_reply(software_vars, ("mixed", 1955)).replace(
                '"bindings": [', '"bindings": [null, 3, [], '
            ),
        ),
        (
            "software",
            make_query_reply(software_vars, ("noted", "1956")).replace(
                '"year": {', '"note": 1, "year": {'
            ),
        ),
        ("software", None),
        ("software", ""),
        ("software", '{"error": {"code": "busy"}}'),
        (
            "country_population",
            make_query_reply(
                country_vars, ("A", "999", "50"), ("A", "2000", "7"), ("A", "2000", "9")
            ),
        ),
        (
            "country_population",
            make_query_reply(
                country_vars,
                ("B", "1", "9"),
                ("C", "5", "9" * 18),
                ("D", "5", "9" * 19),
            ),
        ),
        ("articles", articles_body),
        ("articles", articles_body),
        (
            "city_images",
            make_query_reply(
                ["image"],
                *image_rows,
                (None,),
                ("http://h/page.png",),
                ("http://a/new.jpg",),
            ),
        ),
        ("city_images", "<html>busy</html>"),
        (
            "revisions",
            make_history_reply(
                p1=[
                    (1, "2020-02-29T23:59:59Z", ""),
                    (2, "2021-02-29T00:00:00Z", " é\n"),
                ],
                p2=None,
            ),
        ),
        (
            "revisions",
            make_history_reply(
                p1=[(1, "2020-02-29T23:59:59Z")],
                p2=[(1, "2020-02-29T23:59:59Z"), (4, "2024-01-01T24:00:00Z")],
            ),
        ),
        (
            "revisions",
            make_history_reply(
                p2=[
                    (5, "2024-03-10T02:30:00Z"),
                    (6, "2024-03-10 02:30:00"),
                    (7, "2024-06-30T23:59:60Z"),
                    (8,),
                ]
            ),
        ),
        ("revisions", '{"query": {"pages": []}}'),
        (
            "revisions",
            make_history_reply(p4=[(10, "0900-01-01T00:00:00Z")]).replace(
                '"p4"', '"-1": "gone", "p4"'
            ),
        ),
        ("revisions", make_history_reply(p3=[(9, "2019-01-01T00:00:00Z")])[:-3]),
    ]
    return [
        (i, topic, SAMPLE_TIMESTAMP, body) for i, (topic, body) in enumerate(responses)
    ]


def _make_annotation(filename, size, **extra_fields) -> dict:
    return {
        "Filename": filename,
        "Image Size": size,
        **{key.replace("_", " "): value for key, value in extra_fields.items()},
    }


DATA_FILES = {
    "languages/a.json": '[{"languageLabel": "C", "year": "1972"}, {"languageLabel": "\\u0043", "year": 1972},\n'
    ' {"languageLabel": "", "year": "0007"}, {"languageLabel": null, "year": "1"},'
    ' {"languageLabel": "x", "year": 19.0}, null, 5, {"languageLabel": "c", "year": " 1972"},'
    ' {"languagelabel": "y", "year": "1972"}]',
    "languages/cut.json": '[{"languageLabel": "A", "year": "1960"}, {"languageLabel": "B", "ye',
    "languages/object.json": '{"languageLabel": "A", "year": "1961"}',
    "languages/twice.json": '[{"languageLabel": "A", "year": "1962"}][]',
    "languages/none.json": " [ ] ",
    "languages/empty.json": "",
    "languages/notes.txt": '[{"languageLabel": "A", "year": "1963"}]',
    "languages/a.csv": 'C,1970\r\n"A, ""B""",1999\r"Q","2000"\n\nsay "hi",1\n"open,1999\n,1999\n"",1999\n C ,0001\n'
    " C ,1\nname,year\na,1,2\nshort\nLanguageLanguage 𝜆,2024",
    "languages/late.csv": "\nname,1\n\n",
    "languages/empty.csv": "",
    "languages/a.tsv": 'name\tyear\na,b\t1980\n"x\ty"\t1981\nz,1982\n',
    "population/a.csv": 'year,population\n2001,70\n2000,70\r\n2000,9\n"1999",5\n1998,-1\n\n'
    "19999,3\n1,2,3\nyear,population",
    "population/bad.csv": "year,population\nn/a\n",
    "population/empty.csv": "",
    "cities/a.json": json.dumps(
        [
            {"cityLabel": label, "year": year, "population": population}
            for label, year, population in [
                ("a", "1501", 10),
                ("a", 1501, "10"),
                ("b", "1900", "30"),
                ("", "1700", "999999999"),
                ("old", "1500", "5"),
                (None, "1600", "5"),
                ("huge", "1600", "1000000000"),
            ]
        ]
    ),
    "annotations/1.json": json.dumps(
        [
            _make_annotation(
                "p0",
                "499x10",
                Orientation="first",
                Auto_Tags=["z"],
                Dominant_Colors=["#FFa500", None, "#12345", "#ffa500\n"],
            ),
            _make_annotation(
                "p1",
                "10x500",
                Auto_Tags=[None, "B"],
                Dominant_Colors=["#ffa500", "#004000"],
            ),
            _make_annotation("new", "2000x1", Orientation="landscape", User_Tags=None),
            _make_annotation("", "1x1", Dominant_Colors=["#404040"]),
            _make_annotation("zero", "0x5"),
            {"Auto Tags": {"not": ["a list"]}, **_make_annotation("p3", "1x2")},
        ]
    ),
    "annotations/2.json": json.dumps(
        [
            _make_annotation("p0", "9x9", Orientation="a"),
            _make_annotation("p0", "01999x1", Auto_Tags=[]),
            _make_annotation("p1", "5X5"),
        ]
    ),
    "annotations/3.json": json.dumps(
        [_make_annotation("p2", "1x1", Dominant_Colors=["#000000"])]
    )[:-1],
}


def _make_triples() -> list[tuple]:
    facts = """
        a1 instance_of scientific_article | a1 title T en | a1 title U en | a1 main_subject s1 | a1 main_subject s2
        a1 publication_date 2011-01 | a1 publication_date 2011-02 | a1 publication_date 2012- | a1 main_subject s3
        a2 instance_of scientific_article | a2 title T en-gb | a2 main_subject s1 | a2 publication_date 2015-01
        a3 instance_of scientific_article | a3 title T en | a3 main_subject s1 | a3 publication_date -2015-01
        s1 label Stars en | s2 label Stars en | s2 label Sun en | s3 label Soleil fr
        l1 instance_of programming_language | l1 label L en | l1 inception 0001-01 | l1 inception unknown
        l1 paradigm s1 | l1 paradigm s2 | l1 paradigm s3 | l2 instance_of programming_language | l2 label M en
        c1 instance_of big_city | c1 country k1 | c1 country k2 | c1 label Ville fr | c1 label Cité fr
        c1 image http://h/new.jpg | c1 image http://h/m/new.jpg?w=1 | c1 image http://h/page.png | c1 image http://h/
        c1 image http://h/loop | c2 instance_of big_city | c2 image http://h/dot.png | c2 image http://h/gone.png
        c2 image http://h/hop0 | c2 image http://h/hop1 | c2 image http://h/nowhere | c2 image http://h/blank
        k1 instance_of country | k1 label Land en | k2 instance_of country | k2 label Land en | k2 label Pays fr
        k1 population_statement t1 | k2 population_statement t1 | k2 population_statement t2 | t2 population_value 1
        t1 population_value 007 | t1 population_value 7 | t1 population_value 10 | t1 population_value 1.5
        t1 point_in_time 2000-01 | t1 point_in_time 0999-01 | h1 heritage_status world_heritage | h1 country k1
        h1 label Ruins en | h2 heritage_status local_heritage | h2 country k1 | h2 label Hut en | h2 coordinates x
        file:dot.png category Zebra | file:dot.png category Ápple | file:dot.png category Zebra | dot.png category No
    """
    points = [
        "Point(180 -90)",
        "POINT (5.0E-4 +1)",
        "Point(181 0)",
        "Point(0  1)",
        "Point(1 2)\n",
        "Point(1e999 2)",
        "unknown",
    ]
    triples = [
        tuple(fact.split())
        for line in facts.strip().splitlines()
        for fact in line.split("|")
    ]
    return 2 * [*triples, *(("h1", "coordinates", point) for point in points)]


WEB_RESPONSES = [
    ("http://h/dot.png", 200, None, RED_PIXEL_PNG),
    ("http://h/new.jpg", 301, "http://cdn/1", b"moved"),
    ("http://cdn/1", 200, "http://h/loop", STRIPED_JPEG),
    ("http://a/new.jpg", 503, None, b"busy"),
    ("http://h/m/new.jpg?w=1", 200, None, RED_PIXEL_PNG),
    ("http://h/a+b%20%C3%A9%zz.bmp", 200, None, NOISE_BMP),
    ("http://h/page.png", 200, None, b"<html>"),
    ("http://h/", 200, None, RED_PIXEL_PNG),
    ("http://h/loop", 302, "http://h/loop2"),
    ("http://h/loop2", 307, "http://h/loop3"),
    ("http://h/loop3", 308, "http://h/loop2"),
    ("http://h/nowhere", 302, None, b""),
    ("http://h/blank", 200),
    *((f"http://h/hop{i}", 303, f"http://h/hop{i + 1}") for i in range(31)),
    ("http://h/hop31", 200, None, b"far"),
    (
        f"{BASE_URL}a.json",
        200,
        None,
        b"encyclopedia.example encyclopedia.example,\xffencyclopedia.example,encyclopediaXexample",
    ),
    (f"{BASE_URL}b.json", 301, f"{BASE_URL}a.json"),
    (f"{BASE_URL}c.json", 404, None, b"encyclopedia.example"),
    (f"{BASE_URL}d.json", 200, None, b""),
    (f"{BASE_URL}e.json", None),
]

IMAGE_FILES = {
    "dot.png": RED_PIXEL_PNG,
    'a "b" +%é/*~🌄.png': STRIPED_JPEG,
    "speckles.v1.jpg": NOISE_BMP,
    "cut.png": RED_PIXEL_PNG[:-1],
    "empty.jpg": b"",
    "": RED_PIXEL_PNG,
}


def generate_photos_and_feedback(
    num_photos: int = 40, num_users: int = 25, seed: int = 1
) -> dict[str, list]:
    """Generate skewed tables with many ties and duplicates: one user rates every photo and every user sees one photo."""
    rng = random.Random(seed)

    def sample_nullable_list(values: list) -> list | None:
        return rng.choice(
            [None, [], *(rng.choices(values, k=count) for count in (1, 2, 3, 6))]
        )

    photos = [
        (
            photo_id,
            f"p{photo_id}",
            sample_nullable_list(["red", "Red", "blue", "unknown", "None", None]),
            sample_nullable_list(
                ["wildlife", "skyline", " #Dunes ", "é", "𝜆", "\uffff", "", None]
            ),
            rng.choice(["thumbnail", "large", None]),
            rng.choice(["portrait", "square", None]),
            rng.choice([2020, -1, None]),
            rng.choice(["Cam", "", None]),
        )
        for photo_id in range(num_photos)
    ]
    pairs = [
        (user_id, photo_id)
        for user_id in range(num_users)
        for photo_id in [0, *rng.choices(range(num_photos + 2), k=user_id % 13)]
    ]
    pairs += [(1, photo_id) for photo_id in range(num_photos)]
    feedback = [
        (
            feedback_id,
            *pair,
            rng.choice(
                ["Favorite"] * 5 + ["NotFavorite", "NotFavorite", "favorite", None]
            ),
            sample_nullable_list(
                ["harbor", "skyline", "##DUNES\t", "dunes", "# x", "#", "", None]
            ),
            datetime(2023, 12, 31)
            + timedelta(
                days=rng.choice([0, 1, 70, 182, 183, 300]), hours=rng.choice([0, 2.5])
            ),
        )
        for feedback_id, pair in enumerate(rng.sample(pairs, len(pairs)))
    ]
    return {"photos": photos, "photo_feedback": feedback + feedback[::3]}


def _generate_digit_scans() -> list[tuple]:
    rng = np.random.default_rng(2)
    scans = [
        (rng.integers(0, 17, 64).tolist(), int(rng.choice([0, 3, 7])))
        for _ in range(20)
    ]
    invalid_scans = [
        (None, 1),
        ([1] * 63, 1),
        ([None] + [1] * 63, 1),
        ([17] * 64, 1),
        ([-1] * 64, 1),
        ([1] * 64, 10),
        ([2] * 64, None),
    ]
    return [
        (3 * i - 20, *scan) for i, scan in enumerate([*invalid_scans, *scans, scans[0]])
    ] + [(100, [0] * 64, 9)]


def _generate_wine_samples() -> list[tuple]:
    rng = np.random.default_rng(3)
    samples = [
        (*rng.normal(i % 3, 1, 8).round(1).tolist(), "aAb"[i % 3]) for i in range(31)
    ]
    invalid_samples = [
        (NAN, *[1.0] * 7, "a"),
        (1.0, INF, *[1.0] * 6, "b"),
        (*[1.0] * 7, None, "a"),
        (*[2.0] * 8, None),
        (*[-INF] * 8, "c"),
    ]
    return [(7 * i, *sample) for i, sample in enumerate(invalid_samples + samples)]


_TEXTS = [
    None,
    "",
    "\n",
    "a\r\nb\rc\n\n",
    "\ufeffx abba Abba\u00a0a\u2003𝜆e𝜆 e\u0301e \x1f a",
    "<div><div/><div\n><divider></div><DIV><div",
    "w " * 25,
]
_LABELS = [
    None,
    "",
    " ",
    "C",
    "C",
    'a,"b",\\',
    "x\ny\r\nz",
    "r\r",
    " QueryLanguage ",
    "b A a B Language,",
    "𝜆",
    "\uffff",
    "null",
    "#x",
    '""',
]

EDGE_CASE_TABLES = {
    "api_replies": _make_reply_rows(),
    "data_files": list(DATA_FILES.items()),
    "digit_scans": _generate_digit_scans(),
    "documents": list(enumerate(2 * _TEXTS)),
    "embeddings": list(
        enumerate(
            [
                None,
                [],
                [1.0],
                [3.0, 4.0],
                [0.1, -2.0, 3e30, 4.0],
                [NAN, 1.0],
                [1.0, None],
                [INF, 1.0],
            ]
        )
    ),
    "graph_triples": _make_triples(),
    "image_files": [
        (name, SAMPLE_TIMESTAMP, data) for name, data in IMAGE_FILES.items()
    ],
    "language_records": [
        (None, None, None),
        *(
            (
                label,
                [None, "", "p", "P", "a.b `c`"][i % 5],
                [1952, None, 0, -7, 9, 10, 2000][i % 7],
            )
            for i, label in enumerate(3 * _LABELS)
        ),
    ],
    "lineitem": [
        *[(1, i) for i in range(1, 20)],
        *[(2, -10)] * 37,
        *[(3, 10)] * 38,
        *[(4, 2**31 - 1)] * 9,
        *[(4, 0), (5, None), (6, None), (6, -3)],
    ],
    "pages": [(page_id, "http://h/", text) for page_id, text in enumerate(_TEXTS)],
    "populations": [
        *[("long", 1958 + i // 2, 10**6 + i**2 - i % 3) for i in range(130)],
        *[("copies", 1970, 5)] * 39,
        *[("copies", 1971, 8)] * 3,
        *[("one year", 2020, population) for population in (4, 4, 9)],
        *[
            ("a", 1970, 0),
            ("B", 1970, 5),
            ("a", 2020, 9),
            ("B", 2020, 2),
            ("c", 2020, 1),
            ("x", 1800, -1),
            ("x", 1801, 0),
        ],
        *[
            (None, 1700, 2**62),
            (None, 1700, 2**62),
            ("n", None, 3),
            ("n", 1970, None),
            (None, None, None),
        ],
    ],
    "queue_messages": list(
        enumerate(
            [
                '"dot.png"',
                None,
                "",
                '""',
                '"cut.png"',
                ' "dot\\u002epng" ',
                '"never.png"',
                '["empty.jpg"]',
                "17",
                '"empty.jpg',
                '"empty.jpg" x',
                json.dumps('a "b" +%é/*~🌄.png'),
                '"dot.png"',
            ]
        )
    )
    * 2,
    "web_responses": WEB_RESPONSES,
    "wine_samples": _generate_wine_samples(),
    **generate_photos_and_feedback(),
}
