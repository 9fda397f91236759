"""Tests for the jobs that fit, save, export, serve and validate factor models."""

import csv
import functools
import itertools
import json
import random
import re
from pathlib import Path

import numpy as np
import pytest
from nextbuy.operators.risk import fit_risk_model
from nextbuy.plans.common_sql import VIEW
from nextbuy.scratch import literal_table
from nextbuy.sources.outputs import load
from tests.support import to_sorted_rows, run_sql

FAST_ALS_PARAMS = {"factors": 8, "iterations": 2}


def view_counts(data_dir, table):
    counts = run_sql(
        data_dir,
        f"SELECT seq, item_id, count(*) FROM {table} WHERE {VIEW} GROUP BY ALL",
    )
    return {(seq, item_id): views for seq, item_id, views in to_sorted_rows(counts)}


def side(rows, side_name):
    return {
        row["id"]: np.array(row["factors"]) for row in rows if row["side"] == side_name
    }


def domains(data_dir):
    return dict(
        to_sorted_rows(run_sql(data_dir, "SELECT item_id, domain_id FROM item_catalog"))
    )


def read_csv_recs(directory):
    return [
        row
        for part in Path(directory).rglob("part-*.csv")
        for row in csv.DictReader(part.read_text().splitlines())
    ]


@pytest.mark.parametrize(
    ("labels", "estimate"), [([], None), ([True, True], 1.0), ([False], 0.0)]
)
def test_risk_model_is_constant_without_both_classes(spark, labels, estimate):
    risk = fit_risk_model(literal_table(spark, zip(labels), "failed boolean"), "failed")
    assert to_sorted_rows(spark.range(1).select(risk)) == [(estimate,)]
