"""Evaluate the models on held-out flights and check that holdout labels do not leak into predictions."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, datediff, lit

from flightops import open_tables
from flightops.models import anomalies, forecast, queries, risk
from flightops.presets import LEARN_BEFORE, TODAY
from tests.support.fixtures import sample_folder
from tests.support.tables import (
    assert_same_rows,
    row,
    run_sql,
    collect_tuples,
    write_tables,
)

NO_SHOWS_SQL = """
SELECT t.id, vuelo_id,
       NOT EXISTS (FROM embarque e WHERE estado = 'OK' AND ticket_aereo_id = t.id AND e.vuelo_id = t.vuelo_id)
           AS outcome,
       fecha < DATE '2024-12-15' AS learn
FROM ticket_aereo t JOIN vuelo v ON v.id = vuelo_id
WHERE fecha < DATE '2025-01-15' AND resultado IS DISTINCT FROM 'CANCELADO'"""

LOST_BAGS_SQL = """
SELECT b.id, vuelo_id, estado = 'PERDIDO' AS outcome, fecha < DATE '2024-12-15' AS learn
FROM equipaje b JOIN vuelo v ON v.id = vuelo_id WHERE fecha < DATE '2025-01-15'"""

SALES_SQL = """
SELECT v.id, count(*) FILTER (fecha - fecha_emision::DATE > 21) AS early, count(t.id) AS final,
       fecha < DATE '2024-12-15' AS learn
FROM vuelo v LEFT JOIN ticket_aereo t ON v.id = vuelo_id WHERE fecha < DATE '2025-01-15' GROUP BY v.id, fecha"""

PASSENGER_FEATURES_SQL = """
SELECT pasajero_id, count(*), avg(fecha - fecha_emision::DATE),
       avg((SELECT count(*) FROM equipaje WHERE ticket_aereo_id = t.id))
FROM ticket_aereo t JOIN vuelo v ON v.id = vuelo_id WHERE pasajero_id IN (SELECT id
      FROM pasajero) GROUP BY pasajero_id"""

TRIPS_SQL = """
SELECT DISTINCT pasajero_id, aeropuerto_origen_id, aeropuerto_destino_id, fecha < DATE '2024-12-15' AS learn
FROM ticket_aereo JOIN vuelo v ON v.id = vuelo_id WHERE pasajero_id IN (SELECT id FROM pasajero)"""


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request):
    return sample_folder(request.param)


def held_out(predictions_df, data_dir, reference_sql):
    """Check the first three columns against the holdout set; return predictions and training rows in pandas."""
    predictions = predictions_df.toArrow()
    ground_truth = run_sql(data_dir, reference_sql)
    assert_same_rows(
        (record[:3] for record in collect_tuples(predictions)),
        (record[:3] for record in collect_tuples(ground_truth) if not record[3]),
    )
    return predictions.to_pandas(), ground_truth.to_pandas().query("learn")


def area_under_curve(labels, scores):
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def test_no_show_model_beats_base_rate_baseline(spark, data_dir):
    holdout_pdf, train_pdf = held_out(
        queries.predict_no_show(spark, data_dir), data_dir, NO_SHOWS_SQL
    )
    assert area_under_curve(holdout_pdf.no_presentado, holdout_pdf.probabilidad) >= 0.70
    brier_scores = [
        ((probability - holdout_pdf.no_presentado) ** 2).mean()
        for probability in (holdout_pdf.probabilidad, train_pdf.outcome.mean())
    ]
    assert brier_scores[0] < brier_scores[1]


def test_lost_bag_model_meets_auc_and_calibration_thresholds(spark, data_dir):
    holdout_pdf, train_pdf = held_out(
        queries.predict_lost_baggage(spark, data_dir), data_dir, LOST_BAGS_SQL
    )
    assert area_under_curve(holdout_pdf.perdido, holdout_pdf.riesgo) >= 0.62
    assert 0.5 <= holdout_pdf.riesgo.mean() / train_pdf.outcome.mean() <= 2


def test_forecast_beats_mean_late_sales_baseline(spark, data_dir):
    holdout_pdf, train_pdf = held_out(
        queries.forecast_flight_tickets(spark, data_dir), data_dir, SALES_SQL
    )
    baseline = (
        holdout_pdf.tickets_tempranos + (train_pdf.final - train_pdf.early).mean()
    )
    assert (holdout_pdf.pronostico >= holdout_pdf.tickets_tempranos).all()
    assert (holdout_pdf.pronostico - holdout_pdf.tickets_final).abs().mean() <= 0.8 * (
        baseline - holdout_pdf.tickets_final
    ).abs().mean()


def test_passenger_segments_have_low_within_cluster_variance(spark, data_dir):
    result = queries.segment_passengers(spark, data_dir).toArrow()
    assert_same_rows(
        (record[:4] for record in collect_tuples(result)),
        collect_tuples(run_sql(data_dir, PASSENGER_FEATURES_SQL)),
    )
    segments_pdf = result.to_pandas()
    features = np.column_stack(
        [
            np.log1p(segments_pdf.tickets),
            segments_pdf.dias_anticipacion,
            segments_pdf.equipajes_por_ticket,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [
            features[segments_pdf.segmento == segment].mean(axis=0)
            for segment in range(5)
        ]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        == segments_pdf.segmento
    ).mean() >= 0.95
    assert ((features - centroids[segments_pdf.segmento]) ** 2).sum() <= 0.45 * (
        features**2
    ).sum()


def get_validated_recommendations(spark, data_dir):
    """Validate the recommendations and return each passenger's training, holdout and recommended routes."""
    train_routes = defaultdict(set)
    holdout_routes = defaultdict(set)
    recommended_routes = defaultdict(list)
    for passenger_id, *route, is_train in collect_tuples(run_sql(data_dir, TRIPS_SQL)):
        (train_routes if is_train else holdout_routes)[passenger_id].add(tuple(route))
    for passenger_id, rank, *route in sorted(
        collect_tuples(queries.recommend_routes(spark, data_dir))
    ):
        recommended_routes[passenger_id].append(tuple(route))
        assert (
            rank == len(recommended_routes[passenger_id])
            and passenger_id in train_routes
        )
    known_routes = set().union(*train_routes.values())
    for passenger_id, flown_routes in train_routes.items():
        assert (
            len(recommended_routes[passenger_id])
            == len(
                set(recommended_routes[passenger_id]) & (known_routes - flown_routes)
            )
            == min(3, len(known_routes - flown_routes))
        )
    return train_routes, holdout_routes, recommended_routes


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    train_routes, holdout_routes, recommended_routes = get_validated_recommendations(
        spark, data_dir
    )
    passenger_counts = Counter(
        route for flown_routes in train_routes.values() for route in flown_routes
    )
    popular_routes = sorted(
        passenger_counts, key=lambda route: (-passenger_counts[route], route)
    )
    baseline_routes = {
        passenger_id: [route for route in popular_routes if route not in flown_routes][
            :3
        ]
        for passenger_id, flown_routes in train_routes.items()
    }
    hits = [
        sum(
            bool(holdout_routes[passenger_id] & set(recommendations[passenger_id]))
            for passenger_id in train_routes
        )
        for recommendations in (recommended_routes, baseline_routes)
    ]
    assert hits[0] > hits[1]


def test_holdout_labels_do_not_leak_into_predictions(spark, sample_dir):
    tables = open_tables(spark, sample_dir)
    train_flights_df = (
        tables["vuelo"]
        .where(col("fecha") < LEARN_BEFORE)
        .select(col("id").alias("vuelo_id"))
    )
    dated_tickets_df = tables["ticket_aereo"].join(
        tables["vuelo"].select(col("id").alias("vuelo_id"), "fecha"), "vuelo_id"
    )
    is_known_at_forecast_time = (col("fecha") < LEARN_BEFORE) | (
        datediff("fecha", col("fecha_emision").cast("date")) > 21
    )
    relabeled_bags_df = (
        tables["equipaje"]
        .join(train_flights_df, "vuelo_id", "left_anti")
        .withColumn("estado", lit("PERDIDO"))
    )
    masked_tables_by_model = {
        risk.predict_no_shows: {
            "embarque": tables["embarque"].join(train_flights_df, "vuelo_id")
        },
        risk.predict_lost_bags: {
            "equipaje": tables["equipaje"]
            .join(train_flights_df, "vuelo_id")
            .unionByName(relabeled_bags_df)
        },
        forecast.forecast_tickets: {
            "ticket_aereo": dated_tickets_df.where(is_known_at_forecast_time).drop(
                "fecha"
            )
        },
    }
    for model, masked_tables in masked_tables_by_model.items():
        original_predictions, masked_predictions = (
            {
                record[0]: record[-1]
                for record in collect_tuples(model(input_tables, LEARN_BEFORE, TODAY))
            }
            for input_tables in (
                tables,
                {**tables, **masked_tables},
            )
        )
        assert masked_predictions == pytest.approx(original_predictions, abs=1e-6)


def test_injected_anomalies_are_flagged_with_correct_reason(spark, tmp_path):
    rng = Random(3)
    daily_activity = {
        day: (rng.randint(25, 35), range(9, 17), ["ALTA", "MODIFICAR"])
        for day in range(1, 29)
    }
    daily_activity |= {
        5: (400, range(9, 17), ["ALTA", "MODIFICAR"]),
        12: (30, [3], ["ALTA"]),
        20: (30, range(9, 17), ["ANULAR"]),
    }
    entries = [
        {
            "quien": "agente",
            "ts": datetime(2024, 11, day, rng.choice(hours)),
            "accion": rng.choice(actions),
        }
        for day, (volume, hours, actions) in daily_activity.items()
        for _ in range(volume)
    ]
    entries += [
        {"quien": "nuevo", "ts": datetime(2024, 11, 1) + timedelta(days=min(n, 2))}
        for n in range(500)
    ]
    tables_dir = write_tables(
        tmp_path,
        {
            "log_cambios": [
                row("log_cambios", n, **entry) for n, entry in enumerate(entries)
            ]
        },
    )
    flagged_df = anomalies.score_operator_days(open_tables(spark, tables_dir)).where(
        "inusual"
    )
    expected = {
        date(2024, 11, 5): "volumen",
        date(2024, 11, 12): "horario",
        date(2024, 11, 20): "acciones",
    }
    assert dict(collect_tuples(flagged_df, "dia", "motivo")) == expected


@pytest.fixture
def check_ins_dir(tmp_path):
    """Write two flights boarded only by passenger 1, who checked in. Passenger 3 has no passenger record."""
    tickets = [
        row("ticket_aereo", n, vuelo_id=1 + n % 2, pasajero_id=1 + n % 3)
        for n in range(1, 181)
    ]
    boarded_tickets = (ticket for ticket in tickets if ticket["pasajero_id"] == 1)
    tables = {
        "vuelo": [row("vuelo", 1), row("vuelo", 2, fecha=date(2024, 12, 1))],
        "pasajero": [row("pasajero", 1, check_in=1), row("pasajero", 2, check_in=0)],
        "ticket_aereo": tickets,
        "embarque": [
            row(
                "embarque",
                ticket["id"],
                ticket_aereo_id=ticket["id"],
                vuelo_id=ticket["vuelo_id"],
                estado="OK",
            )
            for ticket in boarded_tickets
        ],
    }
    return write_tables(tmp_path, tables)


def assert_predictions_follow_check_in(predictions_df):
    actual = (
        (ticket_id, is_no_show, probability > 0.5)
        for ticket_id, _, is_no_show, probability in collect_tuples(predictions_df)
    )
    assert_same_rows(actual, ((n, n % 3 > 0, n % 3 > 0) for n in range(2, 181, 2)))


@pytest.mark.usefixtures("spread_out")
def test_no_show_model_learns_from_check_ins_with_salted_passenger_join(
    spark, check_ins_dir
):
    assert_predictions_follow_check_in(queries.predict_no_show(spark, check_ins_dir))


def test_no_show_model_learns_from_check_ins_with_broadcast_passenger_join(
    spark, check_ins_dir
):
    assert_predictions_follow_check_in(queries.predict_no_show(spark, check_ins_dir))
