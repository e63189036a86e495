"""Edge-case rows appended to the sample tables.

All data is synthetic, including the people, addresses and corrupted text.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count

MAX_BIGINT = 2**63 - 1
NOON = datetime(2025, 6, 28, 12)
# This wall-clock time does not exist in the time zone of the test session.
DST_GAP_TIMESTAMP = datetime(2024, 10, 6, 2, 30, 0, 123456)
NO_BREAK = "\xa0"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
REPLACEMENT = "\N{REPLACEMENT CHARACTER}"

TEXTS = [
    *[
        None,
        "",
        " ",
        "null",
        "NULL",
        "nu\x00ll",
        " null",
        "null\n",
        "\\N",
        "\\n\\t",
        "#comment",
    ],
    *[
        "a\tb",
        "a\r\nb\rc\n",
        "a\t\x01\nb",
        f"{NO_BREAK}x  y{WIDE_SPACE}",
        "\x85x\x1f",
        f"x{REPLACEMENT}\x7f",
    ],
    *[
        'say "hi", ok',
        '"\x00"',
        "back\\slash\\",
        "vORA kel-TOR o'NEIL",
        " two  spaces ",
        "straße",
        "ΟΔΟΣ",
        "İzmir",
    ],
    *[
        "林小雨",
        "👩\N{ZERO WIDTH JOINER}🚀",
        "\N{HALFWIDTH KATAKANA LETTER A}",
        "long " * 4000,
    ],
]
NUMBERS = [
    *[
        None,
        "",
        "0",
        "00",
        "-0",
        "0.00",
        " 0",
        "+7",
        "-7",
        "7.0",
        "7.5",
        "7.",
        ".5",
        " 7 ",
        "7\n",
        "1e3",
        "NaN",
        "1d",
    ],
    *[
        "$1,012.505",
        "-0.005",
        "0.001",
        "$",
        "99999999.994",
        "99999999.995",
        "2147483648",
        str(MAX_BIGINT),
        str(MAX_BIGINT + 1),
    ],
    *["0" * 50 + "12", "\N{ARABIC-INDIC DIGIT SEVEN}"],
]
DATES = [
    *[
        None,
        "",
        "soon",
        "2024-02-29",
        "2025-02-29",
        "2025-1-02",
        " 2025-01-02",
        "2025-01-02\n",
        "0000-01-01",
    ],
    *[
        "03/04/2025",
        "04/04/2025",
        "13/04/2025",
        "04/31/2025",
        "03-04-2025",
        "04-13-2025",
        "2025/03/04",
        "03.04.2025",
    ],
    *[
        "MAY 04, 2025",
        "sep 04, 2025",
        "Sept 04, 2025",
        "April 4, 2025",
        "04 july 2025",
        "20250230",
        "20241006",
    ],
    *["1582-10-10", "9999-12-31"],
]
EMAILS = [
    *[
        None,
        "",
        "N/A",
        "NONE",
        "Test",
        "-",
        "A.B@Mail.Test",
        " a@mail.test",
        "a@mail.test\n",
        ".a@mail.test",
    ],
    *[
        "a@.mail.test",
        "a@@mail.test",
        "a@mail",
        "a@mail.t",
        "é@mail.test",
        "a\x00@mail.test",
        "a@mail.test",
        "@",
    ],
]

SYSLOG_HEADER = "<134>2025-06-28T11:00:00Z alv-gw-9"
TASK_LOG_MESSAGE = "cloudmgrd[7]: [Originator@6876 sub=T opID=1] [User a@ops.test] PowerOn_Task on vm-1"
SYSLOG_LINES = [
    *[
        "",
        " ",
        "<134>",
        f"{SYSLOG_HEADER} app:",
        f"{SYSLOG_HEADER} app: ",
        f" {SYSLOG_HEADER} app: x",
    ],
    *[
        f"{SYSLOG_HEADER} app[12]:  two: parts $1 \\ ",
        f"{SYSLOG_HEADER} app[]: x",
        f"{SYSLOG_HEADER} app[1234567890]: x",
    ],
    *[
        f"{SYSLOG_HEADER} app: first\nsecond ERRORS\n",
        f"{SYSLOG_HEADER}  app: x",
        f"{SYSLOG_HEADER} app: {'word ' * 4000}",
    ],
    *[
        f"<{pri}>2025-06-28T11:00:00Z BRU app: x"
        for pri in ("0", "007", "191", "192", "1000")
    ],
    *[
        f"<3>{time} h app: x"
        for time in (
            "2025-02-30T00:00:00Z",
            "2025-06-28T24:00:00Z",
            "2025-06-28T11:00:60Z",
        )
    ],
    *[
        f"<3>{time} h app: x"
        for time in (
            "2024-10-06T02:30:00Z",
            "2025-06-28T10:00:00Z",
            "2025-06-28T09:59:59Z",
        )
    ],
    "<3>1969-12-31T23:59:59Z -h app: %A-1-B: not a network device",
    *[
        f"{SYSLOG_HEADER} NETWORK-DEVICE: {message}"
        for message in (
            "no header",
            "%PORT-7-ERRORS: ",
            "%PORT-9-ERRORS: CRC errors detected on port 1 (errors=1234567890)",
            "%PORT-12-ERRORS: CRC errors detected on port 1 (errors=1)",
            "%PORT-4-ERRORS: Port 1 changed state to UP",
            "%PORT-4-LINK_STATE_CHANGE: Port 1 changed state to UP ",
            *["%AUTH-3-LOGIN_FAILED: User 'O'Hara' failed login from - via SSH"] * 3,
        )
    ],
    *[
        f"{SYSLOG_HEADER} {TASK_LOG_MESSAGE} ({status}), TaskId=task-007"
        for status in ("error", "running", "error", "Error")
    ],
    *[
        f"{SYSLOG_HEADER} {TASK_LOG_MESSAGE} (queued), TaskId=task-7{suffix}"
        for suffix in ("", " ", "x")
    ],
    f'{SYSLOG_HEADER} hvkernel: cpu1: StorageIO Cmd(0xFFFFffff) from world 2 to dev "a"b" failed',
    f'{SYSLOG_HEADER} hostd: cpu1: StorageIO Cmd(0xFFFFffff) from world 2 to dev "a" failed',
    f"{SYSLOG_HEADER} hostd[5]: hostd[6]: Event: User a@b@::1 logged in via Console",
    f"{SYSLOG_HEADER} mgmtd[5]: mgmtd[6]: VM ' it's  mine ' config updated",
    f"{SYSLOG_HEADER} mgmtd[5]: mgmtd[6]: VM '' config updated",
]

FAILED_LOGON_TEMPLATE = (
    '<System><EventID>{id}</EventID><TimeCreated SystemTime="2025-06-28T11:59:59Z"/></System>'
    '<EventData><Data Name="SubjectUserName">o&apos;hara</Data><Data Name="IpAddress">::1</Data></EventData>'
)
WINDOWS_EVENTS = [
    *[
        "",
        "text",
        "<Event/>",
        "<event/>",
        "<Event/><Event/>",
        "<Event/>x",
        "<Event><System>\n",
        "<Event>&no;</Event>",
    ],
    *[
        f"<Event>{FAILED_LOGON_TEMPLATE.format(id=event_id)}</Event>"
        for event_id in ("4625", " 04625\n", "46&#50;5", "46<!-- -->25", "4625.0")
    ],
    '<?xml version="1.0" encoding="UTF-16"?><Event xmlns="urn:x"><System><Channel>é</Channel></System></Event>\n',
    """<Event><Extra><EventID>1</EventID></Extra><EventData><Data>x</Data><Data Name="LogonType"/>
    <Data Name="LogonType">3</Data><Data Name="SubjectDomainName"><![CDATA[ A<B ]]></Data>
    <Data Name="IpPort">1234567890</Data></EventData><System><Provider/><Provider Name="second"/>
    <EventID Qualifiers="0">2</EventID><EventID>3</EventID><TimeCreated SystemTime=" 2025-06-28T11:00:00Z "/>
    <Computer>\xa0pc</Computer></System></Event>""",
]

URLS = [
    *[
        "",
        "nope",
        "HTTP://Mixed.Example:8080",
        "http://a.test/ b",
        "http://a.test:123456/",
        "http://a.test#",
        "http://a.test?",
    ],
    "https://a.test/p%20q?x=1&&x=2&flag&=v&eq=a=b&q=a+b%26%C3%A9#frag?no",
    "https://a.test/?bad=%&%zz=1&sign=%+1&bytes=%FF%E2%82&half=%ED%A0%80&raw=é",
]
JSON_TIMESTAMPS = [
    *[
        "0",
        "-1",
        "99999999999",
        "100000000000",
        "9999999999999",
        "10000000000000",
        "1750752900.0",
        str(MAX_BIGINT),
        "true",
    ],
    *[
        '"1750752900"',
        '"2025-01-31T23:52:30Z"',
        '"2025-01-31T23:52:29.999999Z"',
        '"2025-03-09T07:00:00.1234567Z"',
    ],
    *[
        '"2025-11-02T01:30:00-04:00"',
        '"2025-11-02T01:30:00.5-05:00"',
        '"2025-06-24T08:15:00+23:59"',
        '"2025-06-24T08:15:00"',
    ],
    *[
        '"2024-10-06 02:30:00"',
        '"2025-02-30 08:15:00"',
        '"2025-06-24 08:15:00Z"',
        '"2025-06-24T08:15:00+05:60"',
    ],
]
JSON_AMOUNTS = [
    *[
        "0",
        "-0.0",
        "1",
        "1.0",
        "1e0",
        "1.005",
        "-1.005",
        "1005e-3",
        "0.004999",
        "-1e-20",
        "10000",
        "10000.01",
        "1E+30",
    ],
    *[
        "21474836.47",
        "21474836.475",
        "-21474836.484",
        "2147483647.5",
        "-2147483648.5",
        '"1"',
        "null",
        "true",
        "[1]",
    ],
]
EVENT_PAYLOADS = [
    *[
        None,
        "",
        " \t",
        "42",
        "[]",
        "null",
        '"text"',
        "{}",
        " {}\n",
        '[{"event_id":"a"}]',
        '{"event_id":"a"',
    ],
    *[
        '{"event_id":"a"} x',
        '{"event_id":"a"}{}',
        '{"event_id":"a"},1',
        '{"event_id":"a"}]',
        '{"event_id":"a",}',
    ],
    *[
        '{"a":1,"a":2}',
        '{"a":[{"b":1,"b":1}]}',
        "{'a':1}",
        "{a:1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":"raw\ttab"}',
    ],
    *[
        '{"event_id":""}',
        '{"event_id":7,"type":"AUTH","region":["eu"],"priority":"high","items":{},"url":5}',
    ],
    *[
        '{"Event_id":"A","event_id":"a\\n","user":"x","region":null}',
        '{"user":[{"id":1,"email":"kept"}],"region":{}}',
    ],
    '{"user.email":"kept","user":{"email":{"a":1},"id":"1","country":5},"":{"":[[],{},[null,false]]},"a.b":"é\\u00e9"}',
    '{"type":"payment","amount":20000,"priority":"high","region":"eu","items":[1,2,3],"note":"'
    + "é" * 160
    + '"}',
    '{"a":' * 13 + '[[1,{"b":null}],"[{"]' + "}" * 13,
    '{"amount":5,"items":[]}',
    """{"amount":5,"items":[null,1,{"sku":"b","qty":5,"price":-1.5},{"sku":"B","qty":0.5,"price":2},
    {"sku":"b","qty":5,"price":-1.5},{"sku":"c","qty":"1","price":1},{"sku":7,"qty":1,"price":1},
    {"sku":"d","qty":0,"price":1},{"sku":"","qty":1,"price":1e2},{"sku":"e","qty":1}]}""",
    *[
        f'{{"event_id":"u","type":"view","user":{{"id":{user_id},"email":"a@mail.test\\n","country":"us"}}}}'
        for user_id in (
            0,
            -1,
            1.0,
            "1e0",
            MAX_BIGINT,
            MAX_BIGINT - 1,
            MAX_BIGINT + 1,
            900_001,
            "null",
        )
    ],
    *[f'{{"time":{time}}}' for time in JSON_TIMESTAMPS],
    *[f'{{"amount":{amount}}}' for amount in JSON_AMOUNTS],
    *[f'{{"url":"{url}"}}' for url in URLS],
]
CSV_HEADER = "device,metric,reading"
READING_PAYLOADS = [
    *[
        None,
        "",
        "[]",
        "{}",
        '{"device":7,"metric":"","reading":"1.5"}',
        '{"device":" d ","reading":-1e2} ',
        "{} x",
    ],
    *["<record/>", "<other/>", "<record/><record/>", "<record><device>d</record>"],
    " <record><reading>-1.50</reading><device> a&amp;b </device><device>c</device><metric/></record>",
    *[
        f"<record><reading>{text}</reading></record>"
        for text in (" 1", "+1", "1e2", "1.")
    ],
    *[
        CSV_HEADER,
        f"{CSV_HEADER}\n",
        f"{CSV_HEADER}\n,,",
        f"{CSV_HEADER}\na,b",
        f"{CSV_HEADER}\na,b,1,2",
        f"{CSV_HEADER}\na,b,1\nc,d,2",
    ],
    *[
        f'{CSV_HEADER}\r\n"a,\n""b""", m ,"1"\r\n',
        f'{CSV_HEADER}\n"a,b,1',
        f'{CSV_HEADER}\n"a"x,b,1',
        "metric,device,reading\na,b,1",
    ],
]
BUNDLES = [
    *[
        (payload_format, payload)
        for payload_format in ("json_array", "json_map", "lines", "csv", "xml", None)
        for payload in (None, "", "[]")
    ],
    *[
        ("json_array", payload)
        for payload in (
            '[null,1.5,"x",[],{"device":"d"},{"device":1}]',
            "{}",
            "[1] 2",
            "[1,]",
        )
    ],
    *[
        ("json_map", payload)
        for payload in (
            '{"😀":1,"ｱ":null,"b":{"device":"d"},"B":[],"":2}',
            "{}",
            '{"a":1,"a":1}',
        )
    ],
    *[
        ("json_array", f"[{item}]")
        for item in (
            "01",
            "1.",
            "-",
            "1e",
            "1-2",
            "1.5.5",
            "{1:2}",
            '"a"1',
            "true,-0.0,2",
        )
    ],
    *[("lines", payload) for payload in ("\n", "a\r\n\n \nb")],
    *[
        ("csv", payload)
        for payload in (
            '\ndevice,b\r\n\r\n"x\n\ny","""" \n',
            'device,b\n"x\n\ny",""""\n\n,\n',
            'a\n""\n',
        )
    ],
    *[
        ("csv", payload)
        for payload in (
            "a,b\n1",
            "a,b\n1,2,3",
            'a\n"open',
            "device,device\n1,2",
            "a,b\n" + "1,2\n" * 3000,
        )
    ],
]
# Each entry is (seconds after NOON, key, payload).
CACHE_COMMANDS = [
    *[
        (0, "odd", '{"op":"add","value":"a"}'),
        (0, "odd", '{"op":"add","value":"b"}'),
        (299.999999, "odd", '{"op":"get"}'),
    ],
    *[
        (300, "odd", '{"op":"exists"}'),
        (300, "odd", '{"op":"add","value":""}'),
        (301, "odd", '{"op":"get"}'),
    ],
    *[
        (302, "odd", '{"op":"set","value":1}'),
        (303, None, '{"op":"get"}'),
        (304, "odd", '{"op":"GET"}'),
        (305, "odd", None),
    ],
]


def _build_message_rows() -> list[tuple]:
    ids = count(10**12)
    rows = [
        (next(ids), "events", None, NOON, None, payload) for payload in EVENT_PAYLOADS
    ]
    rows += [
        (next(ids), "readings", None, NOON, None, payload)
        for payload in READING_PAYLOADS
    ]
    rows += [
        (next(ids), "bundles", None, NOON, payload_format, payload)
        for payload_format, payload in BUNDLES
    ]
    rows += [
        (next(ids), "state", key, NOON + timedelta(seconds=offset), None, payload)
        for offset, key, payload in CACHE_COMMANDS
    ]
    for minutes in (0, 30, 59.9, 60, 100, 120, 1500):
        rows.append(
            (
                next(ids),
                "events",
                None,
                NOON + timedelta(minutes=minutes),
                None,
                '{"event_id":"resent"}',
            )
        )
    for payload in (
        '{"customer_id":1,"name":5}',
        '{"customer_id":1.0}',
        '{"customer_id":"2"}',
        f'{{"customer_id":{MAX_BIGINT}}}',
    ):
        rows.append(
            (next(ids), "customers", None, NOON + timedelta(days=5), None, payload)
        )
    for topic in ("", "Events", "a/b=c %é*", "007", "é" * 300):
        rows.append((next(ids), topic, "", DST_GAP_TIMESTAMP, "", "a\x00\r\n"))
    return rows + rows[::3]


def _build_sales_rows() -> list[tuple]:
    today, dec = date(2025, 7, 1), Decimal
    return [
        (),
        (MAX_BIGINT, "x" * 200, dec(0), 0, dec(100), today, 1, dec(1), 1, None),
        (
            MAX_BIGINT,
            "é" * 201,
            dec("99999999.99"),
            2**31 - 1,
            dec("-0.01"),
            today,
            120,
            dec(5),
            MAX_BIGINT,
            MAX_BIGINT,
        ),
        (
            None,
            'a "b"\n\x00',
            dec("-0.01"),
            -1,
            dec("100.01"),
            today + timedelta(1),
            0,
            dec("0.9"),
            None,
            MAX_BIGINT,
        ),
        (-1, "", dec("-99999999.99"), -(2**31), None, date(1, 1, 1), 121, None, 1, 1),
        *[
            (None, "bulk", dec(1), i % 3 or None, None, None, None, None, 1, 1)
            for i in range(2100)
        ],
    ]


def _build_wide_order_rows() -> list[dict]:
    customer = {
        "customer_id": MAX_BIGINT,
        "customer_first_name": "Ada",
        "customer_last_name": "",
        "customer_email": "a@mail.test",
    }
    line_item = {
        "order_id": MAX_BIGINT,
        "product_id": MAX_BIGINT,
        "quantity": 1,
        "product_name": "",
    }
    return [
        {},
        {
            "id": None,
            **customer,
            **line_item,
            "order_date": datetime(2025, 1, 1),
            "customer_city": "Later",
        },
        {
            "id": -5,
            **customer,
            **line_item,
            "order_date": DST_GAP_TIMESTAMP,
            "customer_phone": "",
        },
        {
            "id": -5,
            **customer,
            **line_item,
            "order_date": DST_GAP_TIMESTAMP,
            "customer_last_name": None,
            "product_brand": "b",
        },
        {
            "id": -4,
            **line_item,
            "customer_id": -1,
            "order_date": NOON,
            "line_total": Decimal("99999999.99"),
        },
        {
            "id": -3,
            "customer_id": -1,
            "order_id": -1,
            "product_id": -1,
            "quantity": 2,
            "order_date": NOON,
        },
        {"id": -2, **customer, **line_item, "product_id": -1, "product_name": None},
    ] * 2


def _build_user_rows() -> list[tuple]:
    rows = [
        (900_000 + i % 3, None, email, None, NOON) for i, email in enumerate(EMAILS[:3])
    ]
    rows += [
        (user_id, "name", email, "+1 (555) 010-0100", DST_GAP_TIMESTAMP)
        for user_id in (None, MAX_BIGINT)
        for email in EMAILS
    ]
    rows += [(800_000 + i, text, text, text, NOON) for i, text in enumerate(TEXTS)]
    # A chain of transitive duplicates: each row shares its ID with one neighbour and its email with the other.
    rows += [
        (700_000 + i // 2, "chain", f"{(i + 1) // 2}@chain.test", "123", NOON)
        for i in range(80)
    ]
    return [(10**12 + i, *row) for i, row in enumerate(rows)]


TITLES = [
    *[
        "DRAFT: DRAFT: a (copy) (copy)",
        "DRAFT: (copy)",
        f" <b>DRAFT: R&amp;D</b>{NO_BREAK}",
        "a (copy)\n.",
        "--",
        "😀" * 50,
    ],
    *[
        "&amp;amp; &amp;lt; &lt;i&gt; &quot;&#39; &nbsp;",
        "1 < 2 > 0 <a\nb> <c",
        "\N{KELVIN SIGN}elvin",
    ],
]
DELIMITED_LISTS = [
    None,
    "",
    " ",
    ",",
    f"a, a,A,{WIDE_SPACE}a\t,",
    "3, x,03,-1,+4,0,5.0,",
    f"{MAX_BIGINT},{MAX_BIGINT + 1}",
]

EDGE_CASE_ROWS = {
    "raw_transactions": [
        *[(text, "1.50", "2025-01-02", text, "YES", text, text) for text in NUMBERS],
        *[("1", text, None, "1", "no", " 30 ", "0000000001") for text in NUMBERS * 2],
        *[("1", "1", text, "1", "False", "30", " +01 ") for text in DATES],
        *[
            (" 1", "1", " 20250102", "1", text, "30", "01.0")
            for text in (None, "", "y", "TRUE", " yes", "0")
        ],
    ],
    "raw_users": _build_user_rows(),
    "raw_contacts": [
        (),
        *[(MAX_BIGINT, *[text] * 7, DST_GAP_TIMESTAMP) for text in TEXTS * 2],
        *[(None, "a", "b", email) for email in EMAILS],
        (
            -1,
            None,
            None,
            None,
            None,
            None,
            None,
            "xRMA-00412\nINV-1234567890123 case-1 CASE- CASE-0CASE-0",
        ),
    ],
    "raw_inventory": [
        (text,) * 5 for text in [*TEXTS, "\tSKU-1", " \tSKU-1 ", "\n \t"]
    ],
    "raw_subscribers": [
        (),
        *[(MAX_BIGINT, None, email, DST_GAP_TIMESTAMP) for email in EMAILS * 2],
    ],
    "raw_sales": _build_sales_rows(),
    "raw_articles": [
        *[(None, title) for title in [*TITLES, *TEXTS]],
        *[(3, None, None, items, items, items) for items in DELIMITED_LISTS * 2],
    ],
    "raw_schedules": [
        (None, None, text, other, text) for text, other in zip(DATES, reversed(DATES))
    ],
    "wide_orders": _build_wide_order_rows(),
    "audit_log": [
        (-MAX_BIGINT,),
        (
            MAX_BIGINT,
            MAX_BIGINT,
            "login",
            "",
            MAX_BIGINT,
            " ::1",
            "long " * 9000,
            DST_GAP_TIMESTAMP,
            "",
            "failure",
        ),
        *[
            (-10 - i, None, "LOGIN", None, None, text, None, NOON, None, "success")
            for i, text in enumerate(TEXTS)
        ],
        *[
            (-50 - i, 1, "DELETE", None, None, text, None, None, None, "failure")
            for i, text in enumerate(TEXTS)
        ],
        (
            -1,
            -1,
            "LOGIN",
            None,
            None,
            "10.0.0.1\n",
            None,
            datetime(2025, 6, 24),
            None,
            "success",
        ),
        (
            -2,
            1,
            "LOGIN",
            None,
            None,
            "FE80::1",
            None,
            DST_GAP_TIMESTAMP,
            None,
            "success",
        ),
        *[
            (-3 - i, 1, None, *[None] * 6, status)
            for i, status in enumerate(["failure ", "FAILURE", "timeout"])
        ],
    ],
    "device_logs": [
        *[(10**12 + i, "syslog", NOON, line) for i, line in enumerate(SYSLOG_LINES)],
        *[
            (2 * 10**12 + i, "windows", NOON, event)
            for i, event in enumerate(WINDOWS_EVENTS)
        ],
    ],
    "queue_messages": _build_message_rows(),
    "customer": [(-1,), (-2, "", 99, -0.5, "")],
    "part": [(-1,), *[(-2 - i, "jOHN o'neil-3rd", "straße", "") for i in range(30)]],
    "orders": [
        (-1,),
        *[
            (-2 - i, key, "f", price, DST_GAP_TIMESTAMP)
            for i, (key, price) in enumerate(
                [(-2, -0.5), (MAX_BIGINT, 1e20), (0, float("nan")), (-1, float("inf"))]
                * 8
            )
        ],
    ],
    "lineitem": [
        (-1,),
        (-1, 10),
        (-1, 9),
        (-1, 10),
        (-1, -1),
        (-2, MAX_BIGINT),
        (-5, 1),
        (-999, 1),
    ],
}
