"""Generate a small e-commerce dataset of edge cases that conform to the input schemas.

All data is synthetic, including the malformed log lines and JSON documents. Values have low
cardinality and time gaps are based on the jobs' thresholds, so ties and boundary cases are common.
"""

import json
import random

from tests.tables import START_MS, timestamp_at

USERS = [None, -5, 0, 7, 8, 9, 10, 3_000_000_001, 2**63 - 1, *range(20, 45)]
PAGES = [None, -3, 0, 1, 1, 2, 2, 3, 4, 5, 6, 7, 10, 11, 2**40]
CATEGORIES = [-7, 0, *range(1, 14)]
PRODUCTS = [-2, 0, *range(1, 16), 999_999_999_999_999_999]
PAUSES_S = [
    0,
    0,
    0,
    1,
    1,
    9,
    10,
    59,
    119,
    120,
    121,
    600,
    1799,
    1800,
    1801,
    3600,
    86_400,
]
PAUSES_MS = [
    0,
    0,
    1,
    999,
    4_999,
    10_000,
    29_999,
    30_000,
    600_000,
    600_001,
    3_600_000,
    86_400_000,
]
DELAYS_MS = [
    -2_000,
    0,
    1,
    5_000,
    5_001,
    60_000,
    600_000,
    3_600_001,
    86_400_000,
    86_400_001,
]
BAD_TIMES = [
    None,
    "",
    "2024-02-30 10:00:00",
    "0000-00-00 00:00:00",
    "2024-03-10 24:00:00",
    "2024-03-10 23:59:60",
    "2024-03-10T01:00:00",
    "2024-3-10 1:00:00",
    "2024-03-10 01:00",
    "2024-03-10 01:00:00\n",
    " 2024-03-10 01:00:00",
    "2024-03-10 01:00:00.5",
    "２０２４-03-10 01:00:00",
]
EXTREME_TIMES = ["1969-12-31 23:59:59", "1582-10-10 12:00:00", "9999-12-20 23:59:59"]
BAD_DATES = [
    None,
    "",
    " ",
    "2024/03/10",
    "2024-03",
    "2024-03-09",
    "2024-02-12",
    "x" * 400,
]
KEYWORDS = [
    *["shoe", " Shoe\t", "SHOE\n", "red  shoe", "red shoe", "Été", "été", " shoe"],
    *['a,"b"', "", " \t", "鞋", "～", "😀", "k" * 2_100, "hat", "cap", "bag"],
]
EDGE_CASE_ITEMS = ["", "", " 3", "03", "n/a", "-1", "1234567890123456789", "٣", "4\n"]
CITIES = [
    (1, "Aby", "North"),
    (2, "Aby", "South"),
    (3, "Aa", "North"),
    (4, "", "unknown"),
]
AREAS = ["North", "North", "South", "岚屿域", "", "a_b"]
ADS = ["1", "1", "2", "9", "10", "", "7\r", 'q"\\', "é"]
CLICK_USER_IDS = [
    "7",
    "8",
    "9",
    "-5",
    "007",
    "g1",
    "",
    "3000000001",
    "99999999999999999999",
]
BAD_LINES = [
    None,
    "",
    " ",
    "    ",
    "1710028800000 North Aby 7",
    "1710028800000\tNorth\tAby\t7\t1",
    " 1710028800000 North Aby 7 1",
    "soon North Aby 7 1",
    "-5 North Aby 7 1",
    "17100288000000 North Aby 7 1",
    "1710028800000\n North Aby 7 1",
    "١٧١٠ North Aby 7 1",
]
EDGE_CASE_LINES = [
    "0    ",
    "1710028800 North Aby 7 1",
    "0001710028800 North Aby 7 1 and more ",
    "9999999999999 North Upper Aby 7 1",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate rows for all ten input tables, keyed by table name."""
    rng = random.Random(seed)
    labels = ["f", " F\t", "m", "", None, "unknown", "Ärztin"]
    ages = [None, -1, 0, 1, 9, 10, 35, 119, 120, 999]
    return {
        "user_visit_action": _generate_actions(rng),
        "ad_click_log": _generate_click_log(rng),
        "user_info": [
            (
                user,
                "name",
                None,
                rng.choice(ages),
                rng.choice(labels),
                rng.choice(labels),
            )
            for user in USERS[1:-5]
        ],
        "product_info": [
            (
                product,
                rng.choice([None, "", "Lamp"]),
                rng.choice([None, "", " OUTLET", "outlet"]),
            )
            for product in [-1, 500, *PRODUCTS[:-4]]
        ],
        "city_info": CITIES,
        "job_conditions": list(enumerate(_generate_conditions())),
        "ad_blacklist": [("8",), ("ring2",), ("never",), ("heavy101",)],
        "stored_user_counts": [
            ("2024-03-10", "1", "heavy99", 1),
            ("2024-03-10", "2", "split", 39),
            ("2024-03-01", "1", "idle", 500),
            ("2024-03-01", "1", "zero", 0),
            ("2024-03-10", "1", "8", 3),
        ],
        "stored_traffic_counts": [
            ("2024-03-10", "North", "Aby", "1", 5),
            ("2024-03-10", "South", "Far", "77", 900),
            ("2024-03-01", "a", "b_c", "1", 0),
            ("2024-03-01", "a_b", "c", "1", 2),
        ],
        "ad_fraud_labels": [
            (user, rng.choice([0, 1, 1, None, 2]))
            for user in [*CLICK_USER_IDS, "heavy99", "heavy100", "split", "never"]
        ],
    }


def _generate_actions(rng: random.Random) -> list[dict]:
    session_lengths = {None: 20, "": 8, " s": 5, "crawler": 400, "😀": 9, "～": 9}
    session_lengths |= {
        f"s_{index}": rng.choice([1, 1, 2, 4, 7, 10, 30]) for index in range(130)
    }
    rows = []
    for session_id, length in session_lengths.items():
        user = rng.choice(USERS)
        page = rng.choice([0, *PAGES[1:]])
        offset_s = rng.randrange(-12, 4) * 86_400 + rng.choice(
            [0, 3_590, 7_200, 86_390]
        )
        for _ in range(length):
            offset_s += rng.choice(PAUSES_S)
            follows_funnel = page is not None and 0 <= page < 7 and rng.random() < 0.75
            page = page + 1 if follows_funnel else rng.choice(PAGES)
            user = rng.choice(USERS) if rng.random() < 0.012 else user
            id_fields = {"session_id": session_id, "user_id": user, "page_id": page}
            row = _generate_action(rng, timestamp_at(offset_s)) | id_fields
            rows += [row] * rng.choice([1] * 12 + [2, 4])
    rng.shuffle(rows)
    return rows


def _generate_action(rng: random.Random, timestamp: str) -> dict:
    def sample_or_default(probability: float, values, default=None):
        return rng.choice(values) if rng.random() < probability else default

    def generate_id_list(ids) -> str:
        sampled_ids = rng.choices(ids, k=rng.randint(1, 6))
        items = [
            sample_or_default(0.15, EDGE_CASE_ITEMS, str(item)) for item in sampled_ids
        ]
        return sample_or_default(0.15, ["", "  ", "\t", ",,"], ",".join(items))

    missing_id = rng.choice([-1, None])
    has_order = rng.random() < 0.3
    has_payment = rng.random() < 0.3
    return {
        "date": sample_or_default(0.1, BAD_DATES, timestamp[:10]),
        "action_time": sample_or_default(0.06, BAD_TIMES + EXTREME_TIMES, timestamp),
        "search_keyword": sample_or_default(0.3, KEYWORDS),
        "click_category_id": sample_or_default(0.45, CATEGORIES, missing_id),
        "click_product_id": sample_or_default(0.5, PRODUCTS, missing_id),
        "order_category_ids": generate_id_list(CATEGORIES) if has_order else None,
        "order_product_ids": generate_id_list(PRODUCTS) if has_order else None,
        "pay_category_ids": generate_id_list(CATEGORIES) if has_payment else None,
        "pay_product_ids": generate_id_list(PRODUCTS) if has_payment else None,
        "city_id": rng.choice([None, 1, 2, 3, 4, 99]),
    }


def _generate_click_log(rng: random.Random) -> list[tuple]:
    clicks = []
    for user in [*CLICK_USER_IDS, *map(str, range(20, 45))]:
        ms = rng.randrange(-4, 2) * 86_400_000
        for _ in range(rng.choice([1, 5, 20, 60])):
            ms += rng.choice(PAUSES_MS)
            area, city, ad = map(rng.choice, (AREAS, "AB", ADS))
            clicks.append((ms, f"{area} {city} {user} {ad}"))
    # Evenly spaced click sequences that fall just on either side of a threshold.
    for user, ad, first_click_ms, num_clicks, interval_ms in [
        ("heavy99", "1", 0, 99, 29_999),
        ("heavy100", "1", 0, 100, 30_000),
        ("heavy101", "1", 0, 101, 1),
        ("split", "1", 0, 60, 1_000),
        ("split", "2", 500, 60, 1_000),
        ("midnight", "1", -60_000, 120, 1_000),
        ("slow", "1", 43_200_000, 101, 864_000),
        ("again", "1", 5_000, 130, 0),
        ("again", "2", 86_405_000, 100, 0),
        ("again", "1", 172_805_001, 100, 0),
        ("runner", "9", 0, 160, 700),
        ("short", "2", 0, 19, 10),
    ]:
        clicks += [
            (first_click_ms + i * interval_ms, f"North Aby {user} {ad}")
            for i in range(num_clicks)
        ]
    for member in range(7):
        for slot in range(2 if member == 4 else 3):
            ms = (member * 10 + slot) * 1_000
            clicks += [
                (ms, f"South B ring{member} 2"),
                (ms + 999, f"South B ring{member + 1} 2"),
            ]

    clicks = [(START_MS + ms, payload) for ms, payload in clicks]
    lines = [(ms + rng.choice(DELAYS_MS), f"{ms} {payload}") for ms, payload in clicks]
    lines += [(START_MS, value) for value in BAD_LINES + EDGE_CASE_LINES]
    offsets = {0: -70, 1: 2**40, 2: 2**20 - 100}
    rows = []
    for arrival_ms, value in lines:
        shard = rng.choice(list(offsets))
        offsets[shard] += rng.choice([1] * 20 + [2, 3, 63, 64, 65, 200, 2**21])
        redelivered = "Aby" not in (value or "") and rng.random() < 0.05
        rows += [(shard, offsets[shard], arrival_ms, value)] * (1 + redelivered)
    rng.shuffle(rows)
    return [*rows, (9, 5, START_MS, None)]


def _generate_conditions() -> list[str | None]:
    documents = [
        {},
        {"startDate": "", "endData": " \t", "targetPageFlow": "1,2,3,4,5,6,7"},
        {
            "startDate": "2024-03-05",
            "endData": "2024-03-10",
            "targetPageFlow": "1,2,1,2,2,3",
        },
        {
            "startDate": "2024-03-09",
            "endData": "2024-03-09",
            "targetPageFlow": "1,2,3,4,5,6,7,1",
        },
        {
            "startDate": "2024-02-28",
            "endData": "2024-03-02",
            "targetPageFlow": "-3,1,1,2, 3,04,5,",
        },
        {"startDate": "2024-03-10", "endData": "2024-03-01", "targetPageFlow": "1,2"},
        {
            "startDate": "2024-03-08",
            "endDate": "2024-03-09",
            "targetPageFlow": "2,3,999,4,5",
        },
        {"startDate": 20240308, "endData": "2024-03-07", "targetPageFlow": "3,4,5"},
        {"startDate": None, "endData": ["2024"], "targetPageFlow": [1, 2]},
        {"startDate": "2024-03", "endData": "2024-03", "targetPageFlow": "5"},
        {"startDate": "2", "endData": "y", "STARTDATE": "3", "targetPageFlow": "0,1,2"},
        [{"startDate": "2024-03-05"}],
        "text",
        None,
    ]
    malformed_json = [
        None,
        "",
        '{"startDate": "2024-',
        "{'startDate': '2024'}",
        "{} x",
        "{},{}",
    ]
    return [*map(json.dumps, documents), *malformed_json]
