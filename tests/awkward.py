"""Generate a small dataset covering the edge cases of each input format. All names and values are synthetic.

The data is skewed: one location has a third of the history, future and report rows, and half of its history
falls in a single month.
"""

import csv
import io
import math
import random
import shutil
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from panelcast.functions.periods import MONTH_NAMES
from panelcast.operators.reshape import INDICATORS, METADATA_COLUMNS
from panelcast.schema import MEASURES, PANEL_COLUMNS
from tests.support import month_range

SKEWED_LOCATION = "Midtown"
EDGE_CASE_NAMES = (
    "007",
    " padded ",
    'Say "when"',
    "North, Upper",
    "back\\slash",
    "Ékolo",
    "Ékolo",
    "𝔘nit",
    "ｚ",
    "NA",
)
INVALID_CELLS = (
    None,
    "",
    " ",
    "NA",
    "NaN",
    "inf",
    "1e999",
    "5d",
    "0x1p3",
    "12,5",
    "١٢",
    "\t7",
    "7\n",
    "-",
    ".",
)
INVALID_PERIODS = (
    None,
    "",
    "2023-13",
    "2020-7",
    "202201",
    "2023-02-30",
    "1899-12",
    "2022-01\n",
    "2022-01-01 00:00",
)


class _EdgeCaseGenerator:
    def __init__(self):
        self.random = random.Random(7)
        self.levels = {}

    def cells(self, location, period, junk=0.02):
        level = self.levels.setdefault(
            location, math.exp(self.random.uniform(0.5, 5.5))
        )
        seasonality = math.sin(int(period[5:]) * math.tau / 12)
        row = {
            "time_period": self.random.choice(
                [period] * 8 + [f" {period} ", f"{period}-28"]
            ),
            "location": location,
            "rainfall": f"{max(0.0, 90 + 70 * seasonality + self.random.gauss(0, 15)):.2f}",
            "mean_temperature": f"{24 + 4 * seasonality + self.random.gauss(0, 1):.2f}",
            "population": f" {round(level * 900 + self.random.uniform(0, 50))} ",
            "disease_cases": f"{round(level * math.exp(0.6 * seasonality + self.random.gauss(0, 0.2)))}e0",
        }
        return row | {
            name: self.random.choice(INVALID_CELLS)
            for name in MEASURES
            if self.random.random() < junk
        }

    def run(self, location, start_period, num_months, **overrides):
        return [
            self.cells(location, period) | overrides
            for period in month_range(start_period, num_months)
        ]

    def keyless(self, period):
        rows = [
            self.cells(SKEWED_LOCATION, period) | {"time_period": invalid}
            for invalid in INVALID_PERIODS
        ]
        return rows + [self.cells(location, period) for location in (None, "")]

    def numbered(self, rows, id_column="row_id"):
        """Shuffle the rows and assign non-contiguous, signed IDs that are independent of month and row order."""
        ids = self.random.sample(range(-(10**6), 10**12), len(rows))
        return self.random.sample(
            [{id_column: row_id, **row} for row_id, row in zip(ids, rows)], len(rows)
        )

    def history(self):
        rows = [
            row
            for name in EDGE_CASE_NAMES
            for row in self.run(name, "2021-01", 36)
            if self.random.random() > 0.06
        ]
        rows += [
            row for _ in range(4) for row in self.run(SKEWED_LOCATION, "2021-01", 36)
        ]
        rows += [self.cells(SKEWED_LOCATION, "2022-09") for _ in range(140)]
        for length in (1, 2, 3, 4, 9):
            rows += self.run(f"short {length}", "2023-03", length)
        rows += self.run("two\nlines", "2022-01", 24)
        rows += self.run("no people", "2023-01", 12, population=None)
        rows += self.run("minus one", "2023-01", 12, population="-1")
        rows += self.run("all zero", "2023-01", 12, disease_cases="0")
        rows += self.run("constant", "2023-01", 12, disease_cases="17.3")
        rows += self.run("dry gauge", "2023-01", 8) + self.run(
            "dry gauge", "2023-09", 4, rainfall=""
        )
        case_counts = ["4", "-1", "2.5", "-3", "-.5", "6", "0", "-1", "8", "-1", "3"]
        rows += [
            row | {"disease_cases": cases}
            for row, cases in zip(self.run("negative", "2023-02", 11), case_counts)
        ]
        return self.numbered(rows + rows[:5] + self.keyless("2022-05"))

    def future(self):
        known_locations = [
            name
            for name in self.levels
            if name and name not in (SKEWED_LOCATION, EDGE_CASE_NAMES[0])
        ]
        rows = [
            row
            for name in known_locations
            for row in self.run(name, "2024-01", self.random.choice([2, 3, 6]))
        ]
        rows += [
            row for _ in range(9) for row in self.run(SKEWED_LOCATION, "2024-01", 6)
        ]
        rows += self.run("newcomer", "2024-01", 7) + self.run(
            "new, unpeopled", "2024-02", 5, population="NA"
        )
        rows += self.run(EDGE_CASE_NAMES[1], "2023-11", 2) + self.run(
            "short 2", "2025-03", 1
        )
        remarks = [None, None, "", 'a "note", with\na line break']
        for row in rows:
            row["remark"] = self.random.choice(remarks)
            if self.random.random() < 0.15 or row["location"] == "no people":
                row["population"] = None
        return self.numbered(rows + rows[:3] + self.keyless("2024-01"))

    def reports(self):
        rows = [row for name in self.levels for row in self.run(name, "2023-12", 6)]
        rows += self.random.sample(rows, 40) + [
            self.cells(SKEWED_LOCATION, "2024-02") for _ in range(100)
        ]
        rows += self.keyless("2024-01") + self.run(
            "all zero", "2024-01", 2, disease_cases="-2"
        )
        # Timestamps include ties and fall on and around the late-report cutoff for January 2024.
        offsets = [
            timedelta(0),
            timedelta(microseconds=-1),
            timedelta(days=-20),
            timedelta(days=45),
            timedelta(days=160),
        ]
        rows = [
            row | {"received_at": datetime(2024, 3, 2) + self.random.choice(offsets)}
            for row in rows
        ]
        rows = self.numbered(rows, "report_id")
        return rows + rows[:25]

    def export(self):
        periods = month_range("2021-01", 36)
        headers = [
            f"{MONTH_NAMES[int(period[5:]) - 1]}_{period[:4]}" for period in periods
        ]
        measure_by_label = INDICATORS | {
            "Bed nets": "population",
            None: "rainfall",
            next(iter(INDICATORS)).lower(): "rainfall",
        }
        rows = []
        for unit_index, name in enumerate(
            [*EDGE_CASE_NAMES, "two\nlines", None, "", *[SKEWED_LOCATION] * 6]
        ):
            monthly_records = [
                self.cells(name, period, junk=0.08) for period in periods
            ]
            for label, measure in measure_by_label.items():
                row = {
                    "organisationunitid": f"u{unit_index}" if unit_index % 7 else None,
                    "organisationunitname": name,
                }
                row |= {
                    "dataname": label,
                    "datadescription": 'first line\nsecond, "quoted"',
                    "total": "1",
                }
                rows.append(
                    row
                    | {
                        header: record[measure]
                        for header, record in zip(headers, monthly_records)
                    }
                )
        return self.numbered(rows + rows[:4]), [
            *METADATA_COLUMNS,
            *headers,
            "jan_2024",
            "total",
        ]

    def files(self):
        def to_csv(
            rows, columns=PANEL_COLUMNS, line_ending="\n", quoting=csv.QUOTE_MINIMAL
        ):
            buffer = io.StringIO()
            lines = (
                [(row.get(name) or "").replace("\n", "") for name in columns]
                for row in rows
            )
            csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(
                [columns, *lines]
            )
            return buffer.getvalue()

        def columns_except(*excluded):
            return [name for name in PANEL_COLUMNS if name not in excluded]

        corrections = self.run(EDGE_CASE_NAMES[2], "2022-03", 12) + self.run(
            EDGE_CASE_NAMES[3], "2023-10", 5
        )
        long_series = self.run(EDGE_CASE_NAMES[0], "2022-01", 26)
        ragged_lines = "\n2023-01,Ragged,1\n\n2023-02,Ragged,1,2,3,4,5\n2023-03,Ragged,1,2,3,4,\n ,\n2023-04,Ragged"
        future_rows = self.run(SKEWED_LOCATION, "2024-01", 4) + self.run(
            "no people", "2024-01", 2, population=""
        )
        history_csvs = [
            "",
            "﻿",
            to_csv([]),
            to_csv(corrections),
            to_csv(corrections),
            "﻿"
            + to_csv(
                self.run(EDGE_CASE_NAMES[2], "2022-06", 6),
                PANEL_COLUMNS[::-1],
                "\r\n",
                csv.QUOTE_ALL,
            ),
            to_csv(
                long_series + self.run("lone", "2023-01", 1),
                ["Unnamed: 0", *PANEL_COLUMNS],
            ),
            to_csv(
                long_series + self.run("trio", "2023-01", 3),
                ["", *PANEL_COLUMNS, "humidity", "humidity", "rainfall"],
            ),
            to_csv(self.run("flat", "2022-01", 14, disease_cases="5")),
            to_csv(corrections[:4], [*columns_except("rainfall"), "Rainfall"]),
            to_csv(corrections[:4], columns_except("location")),
            to_csv(self.keyless("2023-01")) + ragged_lines,
            to_csv(
                [
                    row
                    for _ in range(12)
                    for row in self.run(SKEWED_LOCATION, "2022-07", 6)
                ]
            ),
        ]
        future_csvs = [
            to_csv(future_rows + future_rows[:1]),
            to_csv(
                future_rows + self.run("stranger", "2024-01", 3),
                columns_except("population", "disease_cases"),
            ),
            to_csv(
                future_rows, columns_except("rainfall", "disease_cases"), "\r\n"
            ).rstrip(),
            to_csv([], columns_except("disease_cases")),
        ]
        kinds = ["history"] * len(history_csvs) + ["future"] * len(future_csvs)
        rows = [
            {
                "file_name": "up.csv",
                "file_kind": kind,
                "received_at": datetime(2024, 1, 1 + i % 3),
                "csv_text": csv_text,
            }
            for i, (kind, csv_text) in enumerate(zip(kinds, history_csvs + future_csvs))
        ]
        return self.numbered(rows, "file_id")


def write_tables(output_dir, models_dir):
    """Write the edge-case tables to ``output_dir`` as Parquet and copy the saved models from ``models_dir``."""

    def write_parquet(name, rows, columns):
        types = {columns[0]: pa.int64(), "received_at": pa.timestamp("us")}
        schema = pa.schema(
            (column, types.get(column, pa.string())) for column in columns
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )

    generator = _EdgeCaseGenerator()
    write_parquet("case_history", generator.history(), ["row_id", *PANEL_COLUMNS])
    write_parquet(
        "future_climate", generator.future(), ["row_id", *PANEL_COLUMNS, "remark"]
    )
    write_parquet(
        "case_reports",
        generator.reports(),
        ["report_id", "time_period", "location", "disease_cases", "received_at"],
    )
    export_rows, export_columns = generator.export()
    write_parquet("wide_export", export_rows, ["row_id", *export_columns])
    write_parquet(
        "panel_files",
        generator.files(),
        ["file_id", "file_name", "file_kind", "received_at", "csv_text"],
    )
    shutil.copyfile(
        models_dir / "saved_models.parquet", output_dir / "saved_models.parquet"
    )
