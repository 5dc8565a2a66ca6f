"""Generate small input tables covering the edge cases that the schemas allow.

All data, including the malformed lines, is synthetic. Columns have low cardinality, so ties and duplicate
keys are common; the data is heavily skewed towards one airport, aircraft and day; and every nullable column
frequently contains nulls.
"""

import datetime
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import DataType

from skymart.sources import schemas
from tests.made_up import make_arrow_table

STATE_NAMES = {
    "AA": ["Alpha"] * 8 + ["ALPHA", "Alpha "],
    "BB": ['Bravo, "North"'],
    "CC": [" Côte \\ d'Or"],
    "DD": ["Delta"] * 3 + [""],
    "": ["Nowhere"],
}
AIRPORT_STATES = {
    "HUB": "AA",
    "AAX": "AA",
    "hub": "BB",
    "BBX": "BB",
    "ÇCX": "CC",
    "DDX": "DD",
    "": "",
}
CARRIERS = ["C1"] * 5 + ["C2", "C2", "c2", "C3", ""]
LEGAL_NAMES = [
    "Plain, Inc.",
    "Legal dba Brand",
    "Other d/b/a Brand",
    'A "B" fka C',
    "A dba ",
    "A (fka B) dba C",
]
MONTHS = [(2017, 12), (2018, 3), (2018, 12), (2019, 3), (2019, 12)]
MONTHS += [(2020, 1), (2020, 3), (2020, 4), (2021, 3), (2022, 1)]
EDGE_CASE_CLOCKS = [0, 5, 59, 100, 130, 1959, 2000, 2350, 2359, 2400, 2401, 1260, -1]
BAD_DATES = [
    None,
    "",
    "n/a",
    "2021-02-30",
    "07/14/2020",
    "2020-3-5",
    "2020-03-05 ",
    "2020-03-05T00:00",
    "0000-01-01",
]
EDGE_CASE_CELLS = [
    "",
    '""',
    "N/A",
    '"1,204"',
    "12.5",
    " 7",
    "+7",
    "1e3",
    "7.",
    "-0",
    "2147483648",
    "9" * 400,
    '"a ""b"" c"',
]


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write every input table to ``output_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in schemas.TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    generator = _TableGenerator(seed)
    return {
        "flights": generator.flights(3000),
        "segments": generator.segments(2500),
        "epidemic_daily": generator.epidemic_daily(),
        "landed_lines": generator.landed_lines(),
        "carriers": generator.carriers(),
        "origin_states": generator.positions("origin"),
        "dest_states": generator.positions("dest"),
        "service_classes": [
            {"code": "F", "description": "Timetabled"},
            {"code": "H", "description": "Unused"},
        ],
    }


class _TableGenerator(random.Random):
    def flights(self, num_rows: int) -> list[dict]:
        rows = []
        for record_id in self.sample(range(10**10, 10**10 + 10 * num_rows), num_rows):
            row = self._flight()
            if rows and self.random() < 0.15:
                original_row = self.choice([rows[0], self.choice(rows)])
                corrected_columns = self.choice(
                    [[], ["dep_time"], ["tail_num", "cancelled"]]
                )
                row = original_row | {
                    column: row[column] for column in corrected_columns
                }
            rows.append(
                row
                | {"record_id": record_id, "landed_at": self._landing(row["fl_date"])}
            )
        return rows

    def segments(self, num_rows: int) -> list[dict]:
        rows = []
        for _ in range(num_rows):
            row = self.choice(rows) if rows and self.random() < 0.1 else self._segment()
            rows.append(
                row
                | {
                    "landed_at": self._landing(
                        datetime.date(row["year"], row["month"], 28)
                    )
                }
            )
        return rows

    def epidemic_daily(self) -> list[dict]:
        rows = []
        for state in ["AA", "BB", "CC", "aa", "", None]:
            day = datetime.date(2019, 12, 20) + datetime.timedelta(self.randrange(90))
            while day < datetime.date(2022, 1, 10):
                rows.append(self._series_row(state, day))
                day += datetime.timedelta(
                    self.choice([1] * 30 + [0, 0, 2, 7, 8, 9, 40])
                )
        return rows

    def carriers(self) -> list[dict]:
        rows = [
            ("C1", name) for name in ("Legal dba Brand", "Other dba Brand", None, None)
        ]
        rows += [
            ("C2", "Two"),
            ("C2", "Two"),
            ("c3", " padded "),
            (None, "No code"),
            ("", "X f/k/a fka Y"),
        ]
        rows += [
            ("Z1", "A dba dba B"),
            ("Z2", "Line\nbreak dba Next\nline"),
            ("Z3", " dba  d/b/a "),
            ("Z4", ""),
        ]
        return [
            {"code": code, "description": description} for code, description in rows
        ]

    def positions(self, prefix: str) -> list[dict]:
        rows = [
            ("AA", "9.5", "-100.25"),
            ("AA", "10.5", "-99"),
            ("BB", "", None),
            ("CC", "NaN", "1"),
            ("", "1", "2"),
        ]
        rows += [("CC", "NaN", "1"), (f"{prefix}_state", "latitude", "longitude")]
        return [
            {f"{prefix}_state": state, "latitude": lat, "longitude": lon}
            for state, lat, lon in rows
        ]

    def landed_lines(self) -> list[dict]:
        series_types = {
            schemas.EPIDEMIC_HEADER_NAMES[field.name]: field.dataType
            for field in schemas.EPIDEMIC_DAILY
        }
        file_schemas = {
            "delay": {
                f'"{field.name.upper()}"': field.dataType
                for field in schemas.ONTIME_REPORT
            }
            | {"": None},
            "passengers": {
                field.name.title(): field.dataType for field in schemas.TRAFFIC_REPORT
            }
            | {"": None},
            "series": series_types | {"date": schemas.DATE},
        }
        files = {}
        for dataset, schema in file_schemas.items():
            contents = [
                self._file(schema) for _ in range(12 if dataset == "series" else 5)
            ]
            files |= {
                f"landing/{dataset}/{file_no}.csv": lines
                for file_no, lines in enumerate(contents)
            }
            for name in ("0 (1).csv", "0.csv.tmp", "0.CSV", "old/0.csv"):
                files[f"landing/{dataset}/{name}"] = contents[0]
            files[f"landing/{dataset}/no_header.csv"] = {
                line_no: contents[1][line_no] for line_no in (2, 3, 4)
            }
            files[f"landing/{dataset}/only_header.csv"] = {
                1: contents[2][1] + ",never_filled"
            }
            files[f"landing/{dataset}/swapped.csv"] = contents[0] | {
                2: contents[0][3],
                3: contents[0][2],
            }
        rows = []
        for path, lines in files.items():
            file_metadata = {
                "file_path": path,
                "modified_at": datetime.datetime(2021, 3, 14, 2, self.randrange(4)),
            }
            rows += [
                file_metadata | {"line_no": line_no, "line": line}
                for line_no, line in lines.items()
            ]
        self.shuffle(rows)
        return rows

    def _flight(self) -> dict:
        year, month = self.choice(MONTHS)
        day = datetime.date(year, month, 1) + datetime.timedelta(
            self.choice([0, 1, 2, 10, 28, 29, 30])
        )
        day = datetime.date(2020, 3, 8) if self.random() < 0.33 else day
        dep_minutes = self.randrange(0, 1440, self.choice([1, 15, 15]))
        arr_minutes = dep_minutes + self.choice([0, 45, 60, 180])
        delays = [
            self.choice([-20, -5, 0, 0, 14, 15, 30, 90, 400, 720]) for _ in range(2)
        ]
        delay_causes = [
            name for name in schemas.ONTIME_REPORT.names[-5:] if self.random() < 0.6
        ]
        nullable_fields = {
            "tail_num": self.choice(
                ["N1", "N1", "N2", "n2", "", f"N{self.randrange(200)}"]
            ),
            "origin_city_name": self.choice(["Town, AA", "Town", " Town, Old, AA", ""]),
            "dest_city_name": self.choice(["Town, AA", "Port, BB", ", BB"]),
            "crs_dep_time": self._clock(dep_minutes),
            "dep_time": self._clock(dep_minutes + delays[0]),
            "crs_arr_time": self._clock(arr_minutes),
            "arr_time": self._clock(arr_minutes + delays[1]),
            "dep_delay": delays[0] + self.choice([0.0, 0.0, 60.0]),
            "arr_delay": delays[1] + self.choice([0.0, 0.0, 0.5, 0.75]),
            "cancelled": self.choice([0.0] * 12 + [1.0, 1.0, 2.0]),
            "cancellation_code": self.choice(["A", "B", "C", "D", "b", ""]),
            "diverted": self.choice([0.0] * 9 + [1.0]),
            "crs_elapsed_time": float(arr_minutes - dep_minutes),
            "taxi_out": self.choice([0.0, 12.0, 31.0]),
            "air_time": self.choice([-1.0, 40.0, 170.0]),
            "distance": self.choice([0.0, 300.0, 2500.0]),
            **{
                cause: self.choice([0.0, 0.0, -1.0, 15.0, 30.0])
                for cause in delay_causes
            },
        }
        return {
            **self._route(),
            **self._with_nulls(nullable_fields),
            "year": day.year if self.random() < 0.95 else year,
            "month": day.month if self.random() < 0.95 else month,
            "fl_date": day,
            "op_unique_carrier": self.choice(CARRIERS),
            "op_carrier_fl_num": self.randrange(60),
        }

    def _segment(self) -> dict:
        year, month = self.choice(
            [self.choice(MONTHS), (self.randint(2018, 2021), self.randint(1, 12))]
        )
        nullable_fields = {
            "unique_carrier": self.choice(CARRIERS),
            "unique_carrier_name": self.choice([*LEGAL_NAMES, "Two\nlines"]),
            "seats": self.choice([0.0, 100.0, 100.0, 100.0, 128.0, -4.0]),
            "passengers": self.choice([0.0, 25.0, 50.0, 50.0, 75.0, 150.0, -3.0]),
            "payload": 1000.0,
            "departures_performed": self.choice([0.0, 1.0, 2.0, 30.0]),
            "freight": self.choice([0.0, 10.0, -10.0]),
            "mail": self.choice([0.0, 5.0]),
            "distance": self.choice([0.0, 300.0, 2500.0]),
            "class": self.choice(["F", "f", "Z"]),
            "data_source": self.choice(["DU"] * 8 + ["DF", "DF", "IU", "IF", "du"]),
        }
        return {
            **self._route(),
            **self._with_nulls(nullable_fields),
            "year": year,
            "month": month,
        }

    def _series_row(self, state: str | None, day: datetime.date) -> dict:
        days = (day - datetime.date(2020, 1, 1)).days
        metrics = {
            "cases": self.choice(
                [
                    max(days, 0) * 10,
                    max(days, 0) * 9,
                    2**31 - 1 if days > 300 else -(2**31),
                ]
            ),
            "deaths": days,
            "new_cases": self.choice([0, 5, 80, -20]),
            "new_deaths": self.choice([0, 1]),
            "vaccines_administered": days * 100 if days > 350 else None,
            "vaccinations_completed_ratio": self.choice(
                [0.05, 0.1, 0.25, 0.5][: max(days - 250, 100) // 100]
            ),
            "case_density": self.choice([0.0, 24.5, 25.0, 40.0, 40.0]),
            "cdc_transmission_level": self.choice([0, 1, 2, 3, None, None]),
        }
        date = self.choice(BAD_DATES) if self.random() < 0.04 else day.isoformat()
        return {"state": state, "date": date, **self._with_nulls(metrics)}

    def _file(self, schema: Mapping[str, DataType | None]) -> dict[int, str]:
        columns = list(schema)
        if self.random() < 0.3:
            columns.insert(self.randrange(len(columns)), "Extra.Field")
        if self.random() < 0.3:
            columns.pop(self.randrange(len(columns)))
        if self.random() < 0.3:
            self.shuffle(columns)
        lines = [",".join(columns)]
        for _ in range(40):
            line = ",".join(self._cell(schema.get(column)) for column in columns)
            malformed_lines = [
                "",
                lines[0],
                line[: self.randrange(len(line))],
                line + ",1",
                'x,"' * 3000 + "#" * 9000,
            ]
            lines.append(self.choice(malformed_lines) if self.random() < 0.15 else line)
        return dict(enumerate(lines, start=1))

    def _cell(self, data_type: DataType | None) -> str:
        if self.random() < 0.03:
            return self.choice(EDGE_CASE_CELLS)
        values_by_type = {
            schemas.TEXT: ["AA", '"AA"', '"Côte, ""X"""', " aa ", ""],
            schemas.INT: ["5"] * 8 + ['"0005"', "-12"],
            schemas.LONG: ["7", "10000000000"],
            schemas.DOUBLE: ["-3.00", "4", ""],
            schemas.DATE: ["2020-02-29"] * 4
            + ["2020-03-01", '"2021-12-31"', "2021-02-29", "2020-3-1"],
        }
        return self.choice(values_by_type.get(data_type, [""]))

    def _route(self) -> dict:
        route = {}
        for prefix in ("origin", "dest"):
            airport = self.choice(["HUB", "HUB", *AIRPORT_STATES])
            state = AIRPORT_STATES[airport]
            route |= {prefix: airport, f"{prefix}_airport_id": len(airport)}
            route |= self._with_nulls(
                {
                    f"{prefix}_state_abr": state,
                    f"{prefix}_state_nm": self.choice(STATE_NAMES[state]),
                }
            )
        return route

    def _clock(self, minutes: int) -> int:
        return (
            self.choice(EDGE_CASE_CLOCKS)
            if self.random() < 0.06
            else minutes % 1440 // 60 * 100 + minutes % 60
        )

    def _landing(self, day: datetime.date) -> datetime.datetime:
        if self.random() < 0.004:
            return datetime.datetime(2021, 7, 1)
        return datetime.datetime.combine(day, datetime.time()) + datetime.timedelta(
            self.choice([30, 30, 60, 300])
        )

    def _with_nulls(self, values: dict) -> dict:
        return {
            column: None if self.random() < 0.04 else value
            for column, value in values.items()
        }
