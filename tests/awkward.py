"""Edge-case rows for each stored table. All data, including the malformed lines, is synthetic."""

from datetime import timedelta

from pyspark.sql import SparkSession

from linkloom.sources.tables import SCHEMAS
from tests.support import START_TIME, create_archive_df, create_df, make_weight_line

INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1
NAN, INFINITY = float("nan"), float("inf")
# These two characters sort in opposite orders by code point and by UTF-16 code unit.
WIDE, ASTRAL = "～", "\U0001f600"

FACTS = [
    ("<land>", "<hasCapital>", "<Nantes>"),
    ("<Orlavia_Vexmoor>", "<livesIn>", "<Paris>"),
    ("<Orlavia_Vexmoor>", "<livesIn>", "<Paris>"),
    ("<Orlavia_Vexmoor>", "<livesIn>", WIDE),
    ("<Orlavia_Vexmoor>", "<livesIn>", ASTRAL),
    ("<Orlavia_Vexmoor>", "<isLeaderOf>", "<club>"),
    ("<Orlavia_Vexmoor>", "<marriedTo>", "<bob>"),
    ("<bob>", "<marriedTo>", "<bob>"),
    ("<bob>", "<livesIn>", "<Paris>"),
    ("<bob>", "<livesin>", "<Paris> "),
    ("<bob>", "<playsFor>", "<club>"),
    ("<bob>", "<playsFor>", "<club>"),
    ("<bob>", "<playsFor>", "<United_Kingdom>"),
    ("<bob>", "<bornIn>", "<town>"),
    ("<bob>", "<bornIn>", "<Paris>"),
    ("", "<playsFor>", "<far>"),
    ("<eve>", "<playsFor>", "<club>"),
    ("<eve>", "<memberOf>", "<club>"),
    ("<club>", "<isLocatedIn>", "<United_Kingdom>"),
    ("<club>", "<isLocatedIn>", "<United_Kingdom>"),
    ("<club>", "<isLocatedIn>", "<town>"),
    ("<far>", "<isLocatedIn>", "<far>"),
    ("<far>", "<isLocatedIn>", "<town>"),
    ("<town>", "<isLocatedIn>", "<United_Kingdom>"),
    ("<United_Kingdom>", "<isLocatedIn>", "<town>"),
    ("<", "", ">"),
]

WEIGHTS = [
    ("2017", 0, "1", 3.0),
    ("2017", 0, "2", 0.5),
    ("2017", 0, "2", 0.5),
    ("2017", 1, "2", 1.0),
    ("2017", 1, "3", 1.0),
    ("2017", 1, "4", 2.0),
    ("2017", 1, "4", -2.0),
    ("2017", 2, "01", 1.0),
    ("2017", -3, "1", 6.0),
    ("2017", -3, "2", 2.0),
    ("2018", 0, "1", 3.0),
    ("2018", 0, "2", 1.0),
    ("2018", 7, "1", 3.0),
    ("2018", 7, "2", 1.0),
    ("2018", LONG_MAX, "3", 2.0),
    ("2019", 0, "1", 0.0),
    ("2020", 0, "1", 1.0),
    ("0999", 0, "", 1.0),
    ("1000", 0, "", 1e-9),
    ("9999", 0, "", 1.0),
    ("10000", 0, "", 1.0),
    ("", 0, "1", 1.0),
    (" 2018", 0, "3", 1.0),
    (f"a/b={ASTRAL}" * 60, 0, WIDE, 1.0),
]

LINES = {
    "hit_lines": [
        (START_TIME, "en Home 3 100"),
        (START_TIME, "en Home 3 100"),
        (START_TIME, f"en.m Home {INT_MAX} 1 more"),
        (START_TIME, f"en.m {ASTRAL} +{INT_MAX} "),
        (START_TIME, f"en.m {WIDE} 0{INT_MAX}  x"),
        (None, "EN Home -4"),
        (START_TIME + timedelta(days=1, minutes=30), '  007 "x'),
        (START_TIME, ".m. Home 0 0"),
        (START_TIME, f"en Home {INT_MAX + 1} 1"),
        (START_TIME, "en Home 3.0 1"),
        (START_TIME, "en Home ٣ 1"),
        (START_TIME, "en Home 3\t 1"),
        (START_TIME, "en Home 3  1"),
        (START_TIME, "en Home  "),
        (START_TIME, ""),
    ],
    "fact_lines": [
        *map("\t".join, FACTS[::-1]),
        *("a\tb\tc\td", "a\tb\tc\t\t", "a\tb\t\td"),
        *("a\tb\t", "\t\t\t", "a b c", ""),
    ],
    "link_lines": [
        *(
            "a,b",
            "a,b,",
            "b,a,c",
            "b,9",
            "10,e",
            ",n",
            "n,,x",
            "s,s",
            '"a", b',
            "q,r",
            "r,x",
        ),
        *("a,", "a;b", ",,", ""),
    ],
    "social_lines": [
        ("persons", "1,Kendall,A,20"),
        ("persons", "+01,Kendall,A,020,extra"),
        ("persons", "2,Lee,Z,-31"),
        ("persons", "2,Lee,B,31"),
        ("persons", "3,Kendall,,-40"),
        ("persons", f"{LONG_MAX},,,{INT_MAX}"),
        ("persons", f"{LONG_MAX + 1},Too,Large,1"),
        ("persons", '4,"Max, Jr",D,25'),
        ("persons", "5,Noa,E,"),
        ("persons", "person_id,first_name,last_name,age"),
        ("contacts", "1,2,friend,3"),
        ("contacts", "1,3,friend,1"),
        ("contacts", "3,3,,0"),
        ("contacts", f"{LONG_MAX},1,friend,-1"),
        ("contacts", f"{LONG_MAX},1,Friend,-1"),
        ("contacts", "1,99,friend,1"),
        ("contacts", "1.0E14,2,friend,1"),
        ("contacts", "01,2,friend,+3,"),
        ("other", "1,2,friend,9"),
    ],
    "model_lines": [
        *(("weights", make_weight_line(*row)) for row in WEIGHTS if row[0] != "2020"),
        (
            "weights",
            ' { "weight" : 2, "x": {"period": 1}, "topicId":5, "termId":"\\u0033", "period":"2016" } ',
        ),
        ("weights", '{"period":2016,"termId":"3","topicId":6,"weight":1}'),
        ("weights", '{"period":"2016","termId":"3","topicId":"6","weight":1}'),
        ("weights", '{"period":"2016","termId":"3","topicId":6.0,"weight":1}'),
        ("weights", '{"period":"2016","termId":"3","topicId":6,"weight":"1"}'),
        ("weights", '{"period":"2016","termId":"3","topicId":6,"weight":1} more'),
        ("weights", '{"period":"2016","termId":"3","topicId":6,"weight":1'),
        ("weights", '[{"period":"2016","termId":"3","topicId":6,"weight":1}]'),
        ("weights", ""),
        ("vocabulary", '{"id":"1","term":"caf\\u00e9"}'),
        ("vocabulary", "{}"),
        (
            "papers",
            '{"id":1,"period":null,"title":"a \\"b\\"","categories":["x",null],"ok":true}',
        ),
        ("papers", "null"),
    ],
}

ROWS = {
    "facts": [
        *FACTS[1:],
        (None, "<livesIn>", "<Paris>"),
        ("<bob>", None, "<Paris>"),
        ("<eve>", "<bornIn>", None),
    ],
    "links": [
        *(
            tuple(edge)
            for edge in ("ab", "ab", "ac", "bc", "ca", "ce", "dc", "zz", "xy")
        ),
        ("9", "10"),
        ("10", "9"),
        ("", WIDE),
        ("", ASTRAL),
        (ASTRAL, ""),
        (None, "a"),
        ("lost", None),
    ],
    "persons": [
        (1, "Kendall", "A", 20),
        (1, "Kendall", "A", 20),
        (2, "Lee", None, 31),
        (2, "Lee", "B", None),
        (3, "Kendall", "C", 40),
        (3, "Abe", "C", -1),
        (4, ASTRAL, "D", 25),
        (4, WIDE, "D", 120),
        (5, None, None, None),
        (-10, "Kendall", "Alone", 18),
        (LONG_MAX, "", "", INT_MAX),
        (None, "Kendall", "Nobody", 50),
        (None, "Kendall", "Nobody", 50),
    ],
    "contacts": [
        *((src, dst, "friend", 3) for src in (1, 5) for dst in (2, 3, 4)),
        (1, 2, "friend", 3),
        (1, 2, "friend", 30),
        (1, 2, "friend", 30),
        (2, 1, "friend", None),
        (1, 2, "family", 0),
        (4, 4, "friend", 1),
        (4, 1, None, INT_MAX),
        (4, 3, "friend ", INT_MAX),
        (LONG_MAX, 1, "friend", -5),
        (LONG_MAX, 99, "friend", 11),
        (None, 1, "friend", 1),
        (98, None, None, None),
    ],
    "topic_weights": [
        *((period, term, topic, weight) for period, topic, term, weight in WEIGHTS),
        ("2017", "1", 0, NAN),
        ("2017", "3", 0, INFINITY),
        ("2021", "1", None, 1.0),
        ("2017", None, 0, 1.0),
        ("2017", "1", 0, None),
        (None, "1", 0, 1.0),
    ],
    "vocabulary": [
        ("1", "Café"),
        ("1", "bar"),
        ("1", "bar"),
        ("2", "x-ray"),
        ("3", None),
        ("3", "bar "),
        (None, "x"),
    ],
    "papers": [
        (1, "2017", "CAFÉ, bar:\nX-ray", "about bars", ["b", "a", "b", None]),
        (1, "2017", "bar", None, ["c"]),
        (1, "2018", "x-ray_bar", "", []),
        (5, "2017", None, "about bars", None),
        (6, "unknown", "", None, [None, "a"]),
        (7, None, "bar", "rays", ["a"]),
        (None, "2017", "bar", "bars", ["a"]),
    ],
}


def write_tables(spark: SparkSession, base_dir: str, empty: bool = False) -> str:
    """Write every stored table to `base_dir` with its edge-case rows, or with no rows if `empty` is set."""
    for name in SCHEMAS:
        df = (
            create_archive_df(spark, name, LINES[name])
            if name in LINES
            else create_df(spark, ROWS[name], name)
        )
        (df.limit(0) if empty else df).coalesce(1).write.parquet(
            f"{base_dir}/{name}.parquet"
        )
    return base_dir
