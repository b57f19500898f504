"""Generate input tables with edge-case values, ties and duplicate keys. All data is synthetic."""

import random
from datetime import UTC, date, datetime, timedelta

from tests.builders import body, item

KEYWORDS = [
    "alpha",
    "alphabet",
    "i.o+",
    "星河",
    "bravo",
    "alpha",
    "ALL",
    "unused",
    "😀",
]
PIDS = [
    "mm_1_2_3",
    "mm_1_2_4",
    "mm_1_5_6",
    "mm_01_2_3",
    "MM_1_2_3",
    "mm_1_2_3\n",
    " s1",
    "",
    "TOTAL",
    "😀",
    "\uffff",
]
NAMES = [
    *(
        None,
        "",
        "NULL",
        "plain",
        "ALPHA",
        "alpha_feed",
        "bravo alphabet",
        "iXoo",
        "i.o+ ALL",
        "星河 😀",
    ),
    *('say "alpha", it\'s', "back\\slash\\n", "two\r\nlines\t", " padded ", "x" * 255),
]
NUMBERS = [
    *(
        None,
        "",
        " ",
        "0",
        "-0",
        "7.",
        ".5",
        "+15",
        "1e3",
        "1.5E-2",
        "-3.25",
        " 3.75 ",
        "10.6",
        "0.0000005",
        "0.125",
    ),
    *(
        "5000000000",
        "1,024",
        "NaN",
        "inf",
        "12d",
        "\t5",
        "5\n",
        "٣",
        "1e22",
        "0x10",
        "--",
    ),
]
RATES = [
    None,
    "",
    "%",
    "0.00%",
    "80.25%",
    "0.01%",
    "150%",
    ".5%",
    "5.%",
    "%5%",
    "12.5",
    "-5%",
    "5 %",
    "1e1%",
    "nan%",
]
BAD_DATES = [
    "",
    "2025-03-30",
    "20250230",
    "2025033",
    "20250330 ",
    "20250330\n",
    "00000000",
    "２０２５０３３０",
]
FAR_DATES = ["00010101", "15821010", "20241230", "20260330", "99991231"]
RATIOS = [
    None,
    "",
    "0.5",
    "0.12345",
    "0.00125",
    "0.00135",
    "1.5",
    "-0.00001",
    " .25 ",
    "1e-2",
    0.75,
    1,
]
BAD_RATIOS = [" ", "abc", "0,5", "0.5f", "NaN", True]
BROKEN_BODIES = [
    *(
        None,
        "",
        "null",
        "[]",
        "[{}]",
        '"busy"',
        "<html>",
        "{} trailing",
        '{"data":{"clickMonitorParamList":[{"ds"',
    ),
    *('{"data":"{}"}', '{"info":[]}'),
    *(
        '{"data":{"clickMonitorParamList":[null]}}',
        '{"data":{"clickMonitorParamList":{}}}',
    ),
]
EMPTY_BODIES = [
    "{}",
    '{"data":null}',
    ' {"info": null, "data": {}}\n',
    '{"info":{"errorCode":404}}',
    body(),
]
FORM_TEXTS = {
    "update_ad_slots": [
        None,
        "",
        "\n",
        "a\r\nb\r\n",
        "b\na\na",
        " a\nA",
        "mm_1_2_3\nmm_1_2_4",
        "mm_1_\r5_6\n\nTOTAL",
    ],
    "update_email_recipients": [
        *(
            None,
            "",
            "nobody",
            "a@b",
            " b@example.com \r\nbad\n\nB@example.com\nb@example.com\n.@",
        ),
        "\u3000c@example.com\xa0\nc@example.com\nd e@example.com",
    ],
    "update_query_days": [
        None,
        "",
        "0",
        "1",
        "007",
        "15",
        "30",
        "31",
        "+2",
        " 2",
        "2\n",
        "2.0",
        "٣",
        "9" * 30,
    ],
    "reset_email_recipients": [None, "ignored@example.com"],
    "reset_query_days": [None, "9"],
    "update_theme": ["5"],
}
URLS = [
    *(
        None,
        "",
        "not a url",
        "//shop.test",
        "file:///x",
        "1http://a.b",
        "http://:80/",
        "http://a.b.:",
        "about:blank",
    ),
    *(
        "HTTPS://A.b.Example.com:8080/x y",
        "ftp://u:p@w@files.shop.test/",
        "http://192.0.2.7#a@b",
        "http://[::1]:80",
    ),
    *(
        "https://find.test/?q=exchange.example",
        "https://MARKET.EXAMPLE",
        "x+y://localhost",
        "http://a.b:c/\n",
    ),
]


def generate_edge_case_tables(seed=0):
    rng = random.Random(seed)
    facts = _generate_facts(rng)
    tables = {
        "slot_facts": facts,
        "publisher_rules": [
            (3 * index - 4, keyword) for index, keyword in enumerate(KEYWORDS)
        ],
        "responses": _generate_responses(rng),
        "dump_lines": _generate_dump_lines(rng, facts),
        "slots": [
            (account_id, pos, rng.choice([*PIDS, "a"]))
            for account_id in (1, 2, 7, 8)
            for pos in range(9)
        ],
        "setting_posts": _generate_posts(rng),
        "run_log": [
            (
                seq,
                _random_account_id(rng),
                _random_boundary_time(rng, date(2025, 3, 20)),
                rng.choice(["ok", "ok", "OK", "failed: x"]),
            )
            for seq in range(-5, 150)
        ],
        "tab_urls": [(index % 6, index // 6, url) for index, url in enumerate(URLS)],
        "session_pairs": [
            (
                session_id,
                pos * 3000,
                rng.choice([None, "", "a", "b=;"]),
                rng.choice([None, "", "1", "x; y"]),
            )
            for session_id in range(9)
            for pos in range(session_id)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_account_id(rng):
    return rng.choice([1, 1, 1, 2, 3, -4, 2**40])


def _random_boundary_time(rng, start_date):
    """Return a timestamp on one of 15 days from ``start_date``, within a microsecond of a schedule boundary."""
    minutes = rng.choice([0, 150, 735, 735, 750, 765, 1430])
    offset = timedelta(
        days=rng.randrange(15), minutes=minutes, microseconds=rng.choice([-1, 0, 0, 1])
    )
    return datetime.combine(start_date, datetime.min.time()) + offset


def _random_ds(rng):
    if rng.random() < 0.08:
        return rng.choice(BAD_DATES + FAR_DATES)
    return f"{date(2025, 2, 24) + timedelta(rng.randrange(38)):%Y%m%d}"


def _random_number(rng):
    return rng.choice(NUMBERS) if rng.random() < 0.4 else str(rng.randrange(1, 9))


def _generate_facts(rng):
    facts = []
    for index in range(700):
        pid = PIDS[0] if index % 3 == 0 else rng.choice(PIDS)
        name = rng.choice(NAMES) if rng.random() < 0.5 else NAMES[PIDS.index(pid) + 3]
        requests = "9e18" if index % 40 == 0 else _random_number(rng)
        metrics = (
            requests,
            rng.choice(RATES),
            _random_number(rng),
            _random_number(rng),
            _random_number(rng),
        )
        create_time = int(
            _random_boundary_time(rng, date(2025, 3, 10))
            .replace(tzinfo=UTC)
            .timestamp()
        )
        facts.append(
            (index * 2**25 - 7, _random_ds(rng), pid, name, *metrics, create_time)
        )
    return facts


def _generate_item(rng):
    fields = item(
        rng.choice([*PIDS, None, "p" * 65]),
        _random_ds(rng),
        adzoneName=rng.choice([*NAMES, "😀" * 255, "😀" * 256]),
        activeRatioDf=rng.choice(RATIOS * 4 + BAD_RATIOS),
        effectPv=rng.choice([12, 0.5, False, None, "9" * 33, *["20"] * 9]),
        estIncome=_random_number(rng),
    )
    extra_fields = rng.choice(
        [{}, {}, {"DS": "x"}, {"备注": None}, {"": [1]}, {"a.b": {"pid": "inner"}}]
    )
    return {
        name: value for name, value in fields.items() if rng.random() > 0.03
    } | extra_fields


def _generate_responses(rng):
    responses = []
    for run_id in range(70):
        account_id = _random_account_id(rng)
        started = _random_boundary_time(rng, date(2025, 3, 31))
        request_day = rng.choice(
            [date(2025, 3, 30), date(2025, 4, 13), started.date() - timedelta(1)]
        )
        error_code = rng.choice(
            [None, None, "user_not_login", "user_not_login", "USER_NOT_LOGIN"]
        )
        for slot_pos in range(rng.randrange(2), rng.randrange(2, 7)):
            body_text = body(
                *(_generate_item(rng) for _ in range(rng.randrange(4))),
                error_code=error_code,
            )
            body_text = (
                rng.choice(BROKEN_BODIES + EMPTY_BODIES)
                if rng.random() < 0.25
                else body_text
            )
            error = rng.choice(["timeout", ""]) if rng.random() < 0.06 else None
            landed_at = started + rng.choice(
                [timedelta(seconds=0.7), timedelta(minutes=15), timedelta(days=3)]
            )
            row = (
                run_id,
                slot_pos,
                account_id,
                started,
                landed_at,
                request_day,
                rng.choice(PIDS),
                body_text,
                error,
            )
            responses += [row] * rng.choice([1, 1, 1, 3])
    return responses


def _generate_dump_lines(rng, facts):
    def to_sql_literal(value):
        if not isinstance(value, str):
            return "NULL" if value is None else str(value)
        escapes = {
            "\\": "\\\\",
            "'": rng.choice(["''", "\\'"]),
            "\n": "\\n",
            "\r": "\\r",
            "\t": "\\t",
            "a": "\\a",
        }
        return f"'{value.translate(str.maketrans(escapes))}'"

    columns = "`id`, `ds`, `pid`, `slot_name`, `requests`, `rate`, `impressions`, `clicks`, `revenue`, `create_time`"
    lines = ["", "\r", "BEGIN;", "/* INSERT INTO `slot_facts` */"]
    for _ in range(250):
        values = list(rng.choice(facts[:150]))
        if rng.random() < 0.4:
            index, value = rng.choice(
                [
                    (0, None),
                    (0, 11),
                    (0, 2**63),
                    (1, None),
                    (2, "p" * 65),
                    (3, "'), (1, '"),
                    (4, 5),
                    (8, None),
                    (9, 1),
                ]
            )
            values[index] = value
        line = f"INSERT INTO `slot_facts` ({columns}) VALUES ({', '.join(map(to_sql_literal, values))});"
        variants = [
            f"{line}\r",
            f"{line} ",
            f"-- {line}",
            line[:-9],
            line.replace("slot_facts", "slot_facts_old"),
        ]
        lines.append(rng.choice(variants) if rng.random() < 0.3 else line)
    return [(index % 3, index // 3 + 1, line) for index, line in enumerate(lines)]


def _generate_posts(rng):
    routes = [
        *FORM_TEXTS,
        *["update_ad_slots", "update_email_recipients", "update_query_days"] * 2,
    ]
    posts = [(0, 9, datetime(2025, 4, 1), "update_ad_slots", None)]
    for post_id in range(1, 160):
        route = rng.choice(routes)
        posted_at = _random_boundary_time(rng, date(2025, 3, 31))
        posts.append(
            (
                post_id,
                _random_account_id(rng),
                posted_at,
                route,
                rng.choice(FORM_TEXTS[route]),
            )
        )
    return posts
