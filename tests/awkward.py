"""Small synthetic test tables covering nulls, ties, hot keys and malformed input."""

import json
import math
import random
from datetime import datetime, timedelta

from cardiolake.schema import FIELDS, FIELD_TYPES, SOURCE_NAMES
from tests.support import PATIENT, write_tables

# Just before daylight saving time starts in New York, which skips the next hour.
BEFORE_DST_CHANGE = datetime(2025, 3, 9, 1, 50)

HEADER = ",".join(SOURCE_NAMES)
VALID_LINE = ",".join(str(value) for value in PATIENT.values())
VALID_JSON = json.dumps(PATIENT)

EDGE_CASE_TEXTS = [
    *(None, "", " ", "m", " M", "varón", "__unknown", "n" * 5000),
    *('a "b" \\', "x\ny\u2028z", "\uff5e", "\U0001f600"),
]
EDGE_CASE_INTEGERS = [None, 0, -1, -11, 999, 2**31 - 1, -(2**31)]
EDGE_CASE_DOUBLES = [None, 0.0, -0.0, -2.5, 1.005, math.nan, math.inf, -math.inf]
EDGE_CASE_CELLS = [
    *(
        "",
        " ",
        " 63 ",
        "+63",
        "-0",
        "007",
        "63.0",
        "63.",
        ".5",
        "1.5e0",
        "1e999",
        "1e",
        "+",
        "1_0",
        "6 3",
        "\t63",
    ),
    *("NaN", "Infinity", "1.5f", "0x1F", "\u0666\u0663"),
    *("2147483647", "2147483648", "-2147483648", "9223372036854775808"),
    *('"63"', '" 63"', '""', '"a,b"', '"say ""hi"""', 'a"b', '"a"b', '"open', ' "63"'),
    '"' + 'long, ""note"" ' * 2000 + '"',
]
EDGE_CASE_JSON_VALUES = [
    *(
        "null",
        '"63"',
        '" 63"',
        '""',
        "63.0",
        "63e0",
        "-7",
        "true",
        "[63]",
        '{"age":1}',
        "2147483647",
        "2147483648",
    ),
    *("-2147483648", '"NaN"', '"a\\"b\\\\"', '"\\u00e9\\u0022 x"', '"é"', "2.5"),
]
EDGE_CASE_PAYLOADS = [
    None,
    b"\xff\xfe{}",
    b'{"sex": "\xe9"}',
    *(
        text.encode()
        for text in (
            *(
                "",
                " ",
                "{}",
                "null",
                "17",
                '"ping"',
                "[]",
                f"[{VALID_JSON}]",
                f" \n{VALID_JSON}\t",
                VALID_JSON[:-1],
            ),
            *(
                VALID_JSON + " x",
                VALID_JSON * 2,
                f"{VALID_JSON},{VALID_JSON}",
                VALID_JSON + "}",
                VALID_JSON + "]}",
            ),
            *(
                VALID_JSON + '],"body":[{},{}',
                VALID_JSON + ',{"seal":"1"}]}',
                "\ufeff" + VALID_JSON,
                VALID_LINE,
            ),
            *(
                "{'age': 1}",
                '{"age": NaN}',
                '{"age": 01}',
                '{"age": 1,}',
                '{"sex": "a\tb"}',
                '{"z": "\\x", "age": 1}',
            ),
            *(
                '{"age": 63, "age": "x"}',
                '{"age": "x", "age": 63}',
                '{"heart_disease": 1, "heart_disease": null}',
            ),
            *(
                '{"Age": 63, " age": 1}',
                '{"\\u0061ge": 5}',
                '{"oldpeak": 1e999}',
                '{"": 1, "a\\"b": null}',
            ),
            *(
                '{"seal": 1, "fault": "x", "body": [], "age": 2}',
                '{"previous": {"age": 1, "age": 2}, "sex": "F"}',
            ),
            '{"age": {"a": 1, "a": 2}, "heart_disease": 1}',
        )
    ),
]


def write_edge_case_tables(folder, seed=7):
    rng = random.Random(seed)
    return write_tables(
        folder,
        intake_lines=_generate_lines(rng),
        study_records=[
            {"record_id": record_id, **_generate_record(rng)}
            for record_id in range(-5, 300)
        ],
        record_messages=_generate_messages(rng),
        stored_predictions=_generate_documents(rng),
        report_requests=_generate_requests(rng),
        sentiment_texts=_generate_texts(rng),
        stop_words=[
            {"word": word}
            for word in ("el", "EL", "LA", "ÉL", "de", "de", "", "two words")
        ],
    )


def _generate_record(rng):
    has_disease = rng.random() < 0.5
    record = {
        "age": rng.randint(30, 60) + 15 * has_disease,
        "sex": rng.choice("MMF"),
        "chest_pain_type": rng.choice(
            ["ASY", "TA"] if has_disease else ["ASY", "NAP", "ATA"]
        ),
        "resting_bp": rng.randint(100, 180),
        "cholesterol": rng.choice([0, rng.randint(150, 350)]),
        "fasting_bs": 0,
        "resting_ecg": rng.choice(["Normal", "LVH", "ST"]),
        "max_hr": rng.randint(90, 190),
        "exercise_angina": rng.choice("YN"),
        "oldpeak": rng.randint(-5, 40) / 10,
        "st_slope": rng.choice(["Flat", "Down"] if has_disease else ["Up", "Flat"]),
        "heart_disease": rng.choice([int(has_disease)] * 12 + [None, -1, 2]),
    }
    for name in FIELDS[:-1]:
        if rng.random() < 0.04:
            record[name] = rng.choice(
                {
                    "string": EDGE_CASE_TEXTS,
                    "double": EDGE_CASE_DOUBLES,
                    "int": EDGE_CASE_INTEGERS,
                }[FIELD_TYPES[name]]
            )
    return record if rng.random() < 0.98 else dict.fromkeys(FIELDS)


def _generate_timestamp(rng, days):
    """Return a timestamp on or near a five-minute boundary, so that many tie or are exactly one window apart."""
    jitter_us = rng.choice([0, 0, 0, 1, -1, 120_000])
    return BEFORE_DST_CHANGE + timedelta(
        days=rng.choice(days), minutes=5 * rng.randint(0, 20), microseconds=jitter_us
    )


def _generate_lines(rng):
    headers = [
        list(SOURCE_NAMES),
        rng.sample(SOURCE_NAMES, 12),
        [f'"{name}"' for name in SOURCE_NAMES],
        ["Ward", *SOURCE_NAMES, "Age", "", "Ward"],
        [
            name
            for name in SOURCE_NAMES
            if name not in ("Sex", "Oldpeak", "HeartDisease")
        ],
        ["Age", " Sex", "age", "ST_Slope"],
        [" "],
    ]
    files = {100: [""], 101: ["", HEADER]}
    for file_id, header in enumerate(headers):
        lines = files[file_id] = [""] * (file_id % 2) + [",".join(header)]
        for _ in range(400 if file_id == 0 else 60):
            values = dict(
                zip(SOURCE_NAMES, _generate_record(rng).values(), strict=True)
            )
            cells = [
                str(values.get(name.strip('"'), 3_000_000_000)).replace("\n", " ")
                for name in header
            ]
            if rng.random() < 0.4:
                cells[rng.randrange(len(cells))] = rng.choice(EDGE_CASE_CELLS)
            cells = rng.choice(
                [cells] * 10 + [cells[:-1], cells[:3], [*cells, "surplus"], header, []]
            )
            lines += [",".join(cells)] * rng.choice([1, 1, 1, 2])
    files[102] = ["Age,Oldpeak"] + [
        line for cell in EDGE_CASE_CELLS for line in (f"{cell},1", f"1,{cell}")
    ]
    return [
        {"file_id": file_id, "line_no": 3 * index - 2, "line_text": text}
        for file_id, lines in files.items()
        for index, text in reversed(list(enumerate(lines)))
    ]


def _generate_messages(rng):
    mistyped_payloads = [
        VALID_JSON.replace(
            f'"{name}": {json.dumps(PATIENT[name])}', f'"{name}": {value}'
        ).encode()
        for name in ("age", "sex", "oldpeak", "heart_disease")
        for value in EDGE_CASE_JSON_VALUES
    ]
    payloads = [
        *EDGE_CASE_PAYLOADS * 2,
        *mistyped_payloads,
        *[VALID_JSON.encode()] * 200,
    ]
    payloads += [
        json.dumps(_generate_record(rng), ensure_ascii=False).encode()
        for _ in range(250)
    ]
    rng.shuffle(payloads)
    offsets = {0: -20, 1: 2**20 - 40, 7: 2**40}
    messages = []
    for payload in payloads:
        partition = rng.choice([0, 1, 1, 7])
        offsets[partition] += rng.choice([1] * 12 + [2, 9, 2**21])
        received_at = _generate_timestamp(rng, days=[-1, 0, 0])
        delay = timedelta(
            minutes=rng.choice([0, 0, 5, 10, 10, -15, 1800]),
            microseconds=rng.choice([0, 0, 1]),
        )
        messages.append(
            {
                "topic_partition": partition,
                "topic_offset": offsets[partition],
                "device_id": rng.choice([1, 1, 1, None, rng.randint(2, 30)]),
                "sent_at": received_at - delay if rng.random() < 0.9 else None,
                "received_at": received_at,
                "payload": payload,
            }
        )
    return messages


def _generate_documents(rng):
    records = [_generate_record(rng) for _ in range(500)]
    documents = []
    for _ in range(2400):
        timestamp = _generate_timestamp(rng, days=[-30, -9, -8, -1, 0, 1])
        prediction = {
            "prediction_label": rng.choice(
                ["riesgo", "sin_riesgo"] * 10 + [None, "", "RIESGO"]
            ),
            "probability": rng.choice(
                [rng.random()] * 12
                + [rng.randint(0, 10) / 10] * 8
                + [-1.0, *EDGE_CASE_DOUBLES]
            ),
            "scored_at": rng.choice(
                [timestamp] * 12 + [BEFORE_DST_CHANGE] * 7 + [None]
            ),
        }
        documents += [
            (PATIENT if rng.random() < 1 / 3 else rng.choice(records)) | prediction
        ] * rng.choice([1, 1, 1, 2])
    ids = rng.sample(range(-1000, 100_000), len(documents))
    return [
        {"prediction_id": prediction_id, **document}
        for prediction_id, document in zip(ids, documents, strict=True)
    ]


def _generate_requests(rng):
    limits = [
        None,
        None,
        "1",
        "7",
        " 25 ",
        "+007",
        "999",
        "5000",
        "9" * 30,
        "0",
        "-3",
        "-0",
        "12.5",
        "",
        "diez",
        "\t5",
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": _generate_timestamp(rng, days=[-40, -30, -9, 0, 0, 5]),
            "endpoint": rng.choice(
                ["/patients", "/predictions", "/risk-summary"] * 3
                + ["/stats", "/Patients"]
            ),
            "risk_arg": rng.choice([None, None, "alto", "bajo", "ALTO", ""]),
            "sex_arg": rng.choice([None, None, None, "", "m", "F", " m", "x", "varón"]),
            "limit_arg": rng.choice(limits),
        }
        for request_id in range(300)
    ]
    return requests + requests[::9]


def _generate_texts(rng):
    sentiment_words = {
        "positivo": ["bien", "GENIAL", "\U0001f600"],
        "negativo": ["mal", "fatal!", "\uff5e"],
        "": ["quizá"],
    }
    common_words = [
        "el",
        "La",
        "él",
        "DE",
        "cafe\u0301",
        "café",
        "a\u00a0b",
        "¡hola,",
        "x",
        "abcd",
        "abcde",
        "ÑANDÚ",
    ]
    texts = []
    for text_id in range(240):
        sentiment = rng.choice([*sentiment_words, "positivo"])
        vocabulary = (
            sentiment_words[sentiment] + common_words + [f"w{rng.randint(0, 900)}"]
        )
        words = rng.choices(vocabulary, k=rng.choice([1, 5, 20] * 9 + [4000]))
        body = "".join(
            word + rng.choice([" ", " ", "  ", "\t", "\n", "\x0b", "\x0c", "\r\n"])
            for word in words
        )
        texts.append(
            {
                "text_id": text_id,
                "posted_at": rng.choice(
                    [_generate_timestamp(rng, days=[-1, 0])] * 9 + [None]
                ),
                "body": rng.choice(
                    [body] * 20 + [" " + body, None, "", " \t", "el LA"]
                ),
                "sentiment": sentiment if rng.random() < 0.75 else None,
            }
        )
    return texts + texts[::7] + texts[:1] * 100
