"""Generate small tables of edge-case rows. All data, including the corrupted text, is synthetic."""

import json
import math
import random
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta

from millrace.functions.times import DAY
from millrace.schemas import (
    DCS_SIGNALS,
    LINE_SIGNALS,
    LINE_TAGS,
    METER_FIELDS,
    PRESS_FIELDS,
    REFINER_FIELDS,
)
from tests.support import at

BEFORE_EPOCH = datetime(1969, 12, 31, 23, 59, 1, 5, UTC)

EDGE_CASE_STRINGS = [
    "",
    " ",
    " 4.5 ",
    "+7",
    ".5",
    "3.",
    "1.25E2",
    "-0",
    "1e999",
    "NaN",
    "inf",
    "12d",
    "0x1F",
    "1.2.3",
    "٤",
    "7\f",
    "1_0",
    "Shutdown",
    "I/O Timeout",
    "No Data ",
    "<b>&amp;",
    '"5"',
    "_x0041_",
    "é\x01",
    "1e30",
]
EDGE_CASE_TIMESTAMPS = [
    "",
    "2024-02-30 00:00:00",
    "2024-03-12 24:00:00",
    "2024-3-12 00:00:00",
    "2024-03-12T00:00:00",
    "2024-03-12 00:00:60",
    " 2024-03-12 00:00:00",
    "1969-12-31 23:59:45",
    "2024-03-10 02:30:00",
]
EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.0]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(random.Random(seed))
    return {
        "tag_dictionary": list(generator.dictionary()),
        "tag_readings": list(generator.readings()),
        "dcs_dump": list(generator.dump()),
        "refiner_points": list(generator.refiner_writes()),
        "historian_files": list(generator.historian_lines()),
        "log_files": list(generator.log_lines()),
        "bulk_files": list(generator.bulk_lines()),
        "press_sheet": list(generator.press_rows()),
        "bus_messages": list(generator.messages()),
        "meter_reports": list(generator.meter_reports()),
        **generator.line_and_production(),
        "press_files": list(generator.press_lines()),
        "press_ranges": [
            {"mill_id": 1, "file_name": "a.csv", "first_line": 4, "last_line": 40}
        ],
    }


def make_notification(
    gateway="g", load="pump", millis="1710201600000", amps="1.5", kw="2.5", **overrides
) -> str:
    content = {"rn": millis, "con": {"C_I_3PM_AVG": amps, "C_KW_TOT_AVG": kw}}
    notification = {
        "sur": f"/hub/plant/{gateway}/{load}/watch",
        "nev": {"rep": {"m2m:cin": content}},
    }
    return json.dumps(
        {"op": 5, "rqi": "q", "pc": {"m2m:sgn": notification}, **overrides}
    )


class _EdgeCaseGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.pick = rng.choice

    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.15):
        return (
            self.pick(edge_cases) if self.chance.random() < edge_case_rate else default
        )

    def cells(self, count: int) -> list[str]:
        count = self.mostly(count, [0, count - 1, count + 2])
        return [
            self.mostly(str(self.chance.randint(1, 4000) / 4), EDGE_CASE_STRINGS, 0.3)
            for _ in range(count)
        ]

    def time_text(self) -> str:
        return self.mostly(
            f"{at(15 * self.chance.randint(230, 250)):%Y-%m-%d %H:%M:%S}",
            EDGE_CASE_TIMESTAMPS,
        )

    def doubles(self, names, edge_case_rate: float) -> dict:
        return {
            name: self.mostly(
                self.chance.randint(396, 1600) / 4, EDGE_CASE_DOUBLES, edge_case_rate
            )
            for name in names
        }

    def dictionary(self) -> Iterator[dict]:
        entries = [("ONP", f"A_ONP:{name}", name) for name in DCS_SIGNALS]
        entries += [
            ("ONP", "twin", "hs_stm"),
            ("ONP", "twin", "hs_stm"),
            ("ONP", "twin", "disp_gap"),
        ]
        entries += [
            ("ONP", "spare", "unused"),
            ("OMG", "other", "hs_stm"),
            ("ONP", "a", "kw1"),
        ]
        entries += [
            ("LB_A", "a", "kw1"),
            ("LB_A", "A", "kw1"),
            ("LB_A", "b", "flow_m"),
            ("NB_C", "b", "kw2"),
        ]
        entries += [
            ("LB_D", "a", "flow_m"),
            ("x/y z", "b", "con"),
            ("NB_A", "A", "am1"),
            ("NB_A", "b", "unused"),
        ]
        for i, (machine, raw_tag, field_name) in enumerate(entries):
            yield {
                "entry_id": 7 * i - 20,
                "machine": machine,
                "raw_tag": raw_tag,
                "field_name": field_name,
            }

    def readings(self) -> Iterator[dict]:
        tags = [f"A_ONP:{name}" for name in DCS_SIGNALS]
        edge_case_tags = [
            None,
            "",
            "twin",
            "twin",
            "Twin",
            "spare",
            "other",
            "x.OMG_1",
            "OMG:1",
            "A_ONP:hs_stm ",
        ]
        edge_case_values = [None, "-2.9", *EDGE_CASE_STRINGS]
        seconds = [
            -DAY - 1801,
            -DAY - 1,
            -DAY,
            -DAY + 1,
            0,
            1,
            2,
            61,
            361,
            662,
            2462,
            9 * DAY,
            9 * DAY + 1,
        ]
        ids = iter(self.chance.sample(range(-5_000, 5_000), 5_000))
        for mill, feed, count in (
            (1, "ONP", 13),
            (1, "OMG", 9),
            (2, "ONP", 6),
            (2, "LB", 1),
            (3, "onp", 2),
        ):
            for second in self.chance.sample(seconds, count):
                for tag in tags * (feed == "ONP") + self.chance.choices(
                    tags[:3] + edge_case_tags, k=14
                ):
                    row = {
                        "reading_id": next(ids),
                        "mill_id": mill,
                        "feed": feed,
                        "ts": self.mostly(
                            at(second + self.pick([0, 0, 0.5, 0.999999])), [None], 0.01
                        ),
                        "tag_id": tag,
                        "tag_value": self.mostly(
                            str(self.chance.randint(396, 900) / 4),
                            edge_case_values,
                            0.02 if tag in tags else 0.4,
                        ),
                        "arrived_at": at(second + self.mostly(1, [2, 90, 2 * DAY])),
                    }
                    yield from [row] * self.mostly(1, [2, 3])

    def dump(self) -> Iterator[dict]:
        for row_id in self.chance.sample(range(-(10**12), 10**12), 400):
            row = {
                **self.doubles(DCS_SIGNALS, 0.005),
                "hs_tmpt_s": 92.3,
                "wp_in_m": self.pick([99.9, 100, 100.1, 500]),
            }
            ts = self.mostly(
                at(20 * self.chance.randint(0, 120)), [None, BEFORE_EPOCH], 0.05
            )
            mill = self.mostly(1, [2, 2, 2, 3, 4], 0.05)
            yield {
                **row,
                "row_id": row_id,
                "mill_id": mill,
                "ts": ts,
                "arrived_at": at(0),
            }

    def line_and_production(self) -> dict[str, list[dict]]:
        line_rows, production_rows = [], []
        starts = [
            datetime(*day, tzinfo=UTC)
            for day in ((1970, 1, 1), (2023, 3, 1), (2023, 5, 1), (2024, 1, 1))
        ]
        for mill, half_window in ((1, 40), (2, 9), (3, 1)):
            for ts in [
                start + timedelta(minutes=20 * step)
                for start in starts
                for step in range(-half_window, half_window)
            ]:
                row = {
                    "mill_id": mill,
                    "ts": ts,
                    **self.doubles(LINE_SIGNALS, 0.15),
                    "temp_s": 0.1,
                    "vib_m": None,
                }
                line_rows.append(
                    {
                        **row,
                        "cons_s": row["power_m"],
                        "temp_m": self.pick([1.0, 2.0, 2.0, 4.0, None]),
                    }
                )
                if math.isfinite(
                    math.nan if row["power_m"] is None else row["power_m"]
                ):
                    production_ts = ts + timedelta(seconds=self.mostly(0, [0.5]))
                    production_rows.append(
                        {
                            "mill_id": mill,
                            "ts": production_ts,
                            "production": self.pick([0.0, -2.0, 80.0, 95.5]),
                        }
                    )
        line_rows += [
            {"mill_id": 4, "ts": at(0)},
            {"mill_id": 5, "ts": at(0), **dict.fromkeys(LINE_SIGNALS, 1.0)},
        ]
        offset = timedelta(days=9)
        unmatched_points = (
            (1, starts[2] + offset, 1.0),
            (2, starts[1] + offset, math.nan),
            (6, at(0), 2.0),
        )
        production_rows += [
            {"mill_id": mill, "ts": ts, "production": value}
            for mill, ts, value in unmatched_points
        ]
        return {"line_points": line_rows, "production_points": production_rows}

    def refiner_writes(self) -> Iterator[dict]:
        for write_id in self.chance.sample(range(-1_000, 1_000), 260):
            refiner = self.mostly(
                self.pick(["LB_A", "NB_C"]), ["NB_B", "lb_a", "NB LB", "", "a/b=é"], 0.3
            )
            second = (
                self.pick([-12 * DAY, -11.8 * DAY])
                + 15 * self.chance.randint(-15, 15)
                + self.mostly(0, [0.5, 7])
            )
            fields = self.doubles(
                self.chance.sample(REFINER_FIELDS[: 4 if refiner == "NB_B" else 9], 3),
                0.4,
            )
            yield {
                "write_id": write_id,
                "mill_id": self.mostly(1, [2]),
                "refiner": refiner,
                "ts": at(second),
                **fields,
            }
        boundary_values = {"kw1": 480.0, "kw2": 480.1, "flow_m": 1_000.0}
        yield {
            "write_id": 1_001,
            "mill_id": 3,
            "refiner": "LB_B",
            "ts": at(1),
            **boundary_values,
        }

    def historian_lines(self) -> Iterator[dict]:
        file_names = [
            "a.csv",
            "B.csv",
            "é +%20[1].csv",
            "c.CSV",
            "d.csv.bak",
            "short.csv",
        ]
        for mill, name in [(mill, name) for mill in (1, 2) for name in file_names]:
            for folder in ("refiner", "line", "plain"):
                tags = self.chance.sample(["a", "A", "b", "b", "", " ", "time"], 5)
                header = [self.mostly("time", ["Time"]), *tags]
                rows = [header] + [
                    [self.time_text(), *self.cells(5)] for _ in range(14)
                ]
                if folder == "plain":
                    rows = (
                        [row[1:2] + row[:1] + row[2:] for row in rows]
                        if name == "B.csv"
                        else rows
                    )
                else:
                    footer_rows = [[], ["", "", "", "", "note"], ["", " "]]
                    rows += [
                        self.pick(footer_rows) for _ in range(2 * (folder == "line"))
                    ]
                    rows = [["banner"], [], ["step", "15s"]] + [
                        ["", "x", *row] for row in rows
                    ]
                yield from _make_file_lines(
                    rows[:3] if name == "short.csv" else rows,
                    ",",
                    folder,
                    name,
                    mill_id=mill,
                )
                tag_mapping = {
                    "a": LINE_TAGS["power_m"],
                    "A": LINE_TAGS["cons_m"],
                    "b": LINE_TAGS["flow_m"],
                }
                renamed_rows = [
                    [tag_mapping.get(cell, cell) for cell in row] for row in rows
                ]
                yield from _make_file_lines(
                    renamed_rows, ",", folder, f"_{mill}{name}", mill_id=3
                )

    def log_lines(self) -> Iterator[dict]:
        serial_dates = [
            "45363.04166667",
            "45363.00015625",
            "61",
            "60.9",
            "2958465",
            "2958465.1",
            "4.5363e4",
            "x",
            "",
        ]
        for mill, name in ((1, "a.txt"), (1, "b"), (2, "a.txt")):
            header = [
                "Date",
                *self.chance.sample(
                    ["Reel speed", "Basis wt.", "수분", "Ash", "Ash", ""], 5
                ),
            ]
            tsv_rows = [header] + [
                [self.time_text()[:-3], *self.cells(5)] for _ in range(25)
            ]
            tsv_rows = [
                [*row[:-1], row[-1] + self.mostly("\r", ["", "\r\r"])]
                for row in tsv_rows
            ]
            times = [
                self.mostly(
                    f"{45363 + self.chance.randint(55, 65) / 1440:.8f}",
                    serial_dates,
                    0.3,
                )
                for _ in range(25)
            ]
            yield from _make_file_lines(tsv_rows, "\t", "tab", name, mill_id=mill)
            sheet_rows = [["log"], [], header] + [
                [time, *self.cells(5)] for time in times
            ]
            yield from _make_file_lines(sheet_rows, ",", "sheet", name, mill_id=mill)

    def bulk_lines(self) -> Iterator[dict]:
        for name in ("a", "b.csv"):
            edge_case_keys = ["007", "-1", "1.0", " 3", "", "9" * 11]
            keys = [
                self.mostly(str(self.chance.randint(0, 12)), edge_case_keys)
                for _ in range(20)
            ]
            yield from _make_file_lines(
                [[key, *self.cells(10)] for key in keys], ",", "datasets", name
            )
        headers_by_file = {
            "t.csv": ["A1", "B1", "C1"],
            "t.more.csv": ["B1", "A1", "A1", ""],
            "T": ["a1", "D1"],
            "u.csv": ["A1"],
        }
        for name, header in headers_by_file.items():
            yield from _make_file_lines(
                [header] + [self.cells(3) for _ in range(20 * (name != "u.csv"))],
                ",",
                "analysis",
                name,
            )

    def press_rows(self) -> Iterator[dict]:
        edge_case_values = ["4..2", "4...2", "..5", "1..2..3", *EDGE_CASE_STRINGS]
        for row_id in self.chance.sample(range(1_000), 60):
            cells = {
                name: self.mostly(
                    self.mostly(str(row_id), edge_case_values, 0.5), [None], 0.02
                )
                for name in PRESS_FIELDS
            }
            cells = self.mostly(cells, [dict.fromkeys(PRESS_FIELDS, "text")])
            yield {
                "row_id": row_id,
                "mill_id": 1,
                "sample_time": self.mostly(self.time_text(), [None], 0.05),
                **cells,
            }

    def press_lines(self) -> Iterator[dict]:
        for name in ("a.csv", "B", "_c.csv"):
            rows = [
                [row[column] or "" for column in ("sample_time", *PRESS_FIELDS)]
                for row in self.press_rows()
            ]
            rows = [
                self.mostly(row, [row[:9], [*row, "", "remark"], []]) for row in rows
            ]
            yield from _make_file_lines(rows, ",", "press", name, mill_id=1)

    def messages(self) -> Iterator[dict]:
        valid = make_notification()
        edge_cases = [
            None,
            "",
            "[]",
            "5",
            "null",
            "{}",
            valid[:-3],
            valid + " x",
            valid + valid,
            f"{valid},{valid}",
            valid + "]",
        ]
        edge_cases += [
            f"[{valid}]",
            valid.replace('"', "'"),
            valid.replace("op", "OP"),
            valid.replace("watch", "w\n"),
        ]
        edge_cases += [f" {valid}\n", valid[:-1] + ', "fr": 1, "fr": 2}']
        edge_cases += [
            make_notification(op=op) for op in (None, "5", 5.0, 4, True, [5])
        ]
        edge_cases += [make_notification(pc=pc) for pc in ("", [1])]
        edge_cases += [
            make_notification(millis=millis)
            for millis in (5, -5, 5.0, "05", "1" * 14, "5\n", "", None)
        ]
        edge_cases += [
            make_notification(amps=amps)
            for amps in (2, -0.125, 1e30, " 3 ", "NaN", "1e999", None, True, [1], {})
        ]
        edge_cases += [make_notification(rqi=rqi) for rqi in (None, 7, "", 'a"é\\')]
        edge_cases += [
            make_notification(gateway=""),
            make_notification(load=""),
            valid.replace("/g/pump/watch", "/g"),
        ]
        ids = self.chance.sample(range(10_000), 500)
        payloads = edge_cases + [self.load_message(index) for index in range(400)]
        for message_id, payload in zip(ids, payloads, strict=False):
            received_at = at(self.chance.randint(0, 300) / 2)
            yield {
                "message_id": message_id,
                "received_at": received_at,
                "topic": "t",
                "payload": payload,
            }

    def load_message(self, index: int) -> str:
        load = self.mostly(
            self.pick(["pump", "31ht-main", "x31HT-MAIN"]),
            ["31HT-MAIN", "31HT-MAIN-2"],
            0.02,
        )
        millis = str(1_710_201_600_000 + 900_000 * self.chance.randint(0, 12))
        return make_notification(
            self.mostly("g", ["G", "é ="]), load, millis, str(index), str(index / 8)
        )

    def meter_reports(self) -> Iterator[dict]:
        for report_id in self.chance.sample(range(1_000), 60):
            tags = {
                "meter_id": self.pick([1, None]),
                "equip": self.pick([None, "", 'a"\né']),
                "factory": None,
            }
            fields = self.doubles(METER_FIELDS[: self.pick([0, 2, 22])], 0.4)
            row = {
                "report_id": report_id,
                "received_at": at(self.chance.randint(0, 2)),
                **tags,
                **fields,
            }
            yield from [row] * self.mostly(1, [2])


def _make_file_lines(
    rows: list[list[str]], separator: str, folder: str, file_name: str, **extra_columns
) -> Iterator[dict]:
    for line_no, row in enumerate(rows):
        yield {
            "folder": folder,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": separator.join(row),
            **extra_columns,
        }
