"""Reference SQL for DuckDB that states what the jobs return.

Each constant is a complete query over the fleet tables registered as views
under their own names (``gps_pings``, ``zone_catalog``, ``day_labels``,
``route_stops``, ``ping_uploads``).  They are written for clarity, not speed,
and serve as an independent statement of each job's result in tests: ordered
sequences use plain window functions over whole truck-days, where the Spark
jobs split days into blocks.
"""

from __future__ import annotations

# Grid and cover definitions shared by the queries below (a WITH-clause body).
_GRID_CTES = """
grid_points AS (
    SELECT *,
        6371000 * radians(longitude - 8.371) * cos(radians(47.214)) AS gx,
        6371000 * radians(latitude - 47.214) AS gy,
        (latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
         AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) AS valid_pos
    FROM gps_pings
),
grid_frac AS (
    SELECT *, (sqrt(3) / 3 * gx - gy / 3) / 200 AS qf, (2.0 / 3 * gy) / 200 AS rf FROM grid_points
),
grid_round AS (
    SELECT *, floor(qf + 0.5) AS qr, floor(rf + 0.5) AS rr, floor(-qf - rf + 0.5) AS sr FROM grid_frac
),
grid_cells AS (
    SELECT * EXCLUDE (gx, gy, qf, rf, qr, rr, sr, dq, dr, ds),
        CASE WHEN valid_pos THEN
            (CAST(CASE WHEN dq > dr AND dq > ds THEN -rr - sr ELSE qr END AS BIGINT) + 1073741824) * 2147483648
               + (CAST(CASE WHEN NOT (dq > dr AND dq > ds) AND dr > ds THEN -qr - sr ELSE rr END AS BIGINT) + 1073741824)
        END AS cell
    FROM (SELECT *, abs(qr - qf) AS dq, abs(rr - rf) AS dr, abs(sr - (-qf - rf)) AS ds FROM grid_round)
),
catalog_auth AS (
    SELECT (i - 1)::INTEGER AS list_pos, authorized_locations[i] AS loc
    FROM zone_catalog, range(1, len(authorized_locations) + 1) t(i)
),
catalog_restr AS (
    SELECT (i - 1)::INTEGER AS list_pos, restricted_zones[i] AS loc
    FROM zone_catalog, range(1, len(restricted_zones) + 1) t(i)
),
zone_centers AS (
    SELECT kind, list_pos, label, rings,
        (sqrt(3) / 3 * (6371000 * radians(lon - 8.371) * cos(radians(47.214)))
            - (6371000 * radians(lat - 47.214)) / 3) / 200 AS qf,
        (2.0 / 3 * (6371000 * radians(lat - 47.214))) / 200 AS rf
    FROM (
        SELECT 'authorized' AS kind, list_pos, loc.type || ':' || loc.name AS label, 3 AS rings,
               loc.lat AS lat, loc.lon AS lon FROM catalog_auth
        UNION ALL
        SELECT 'restricted', list_pos, loc.name, CASE WHEN loc.radius_km < 1.0 THEN 1 ELSE 2 END,
               loc.lat, loc.lon FROM catalog_restr
    )
),
zone_center_cells AS (
    SELECT kind, list_pos, label, rings,
        CAST(CASE WHEN dq > dr AND dq > ds THEN -rr - sr ELSE qr END AS BIGINT) AS cq,
        CAST(CASE WHEN NOT (dq > dr AND dq > ds) AND dr > ds THEN -qr - sr ELSE rr END AS BIGINT) AS cr
    FROM (
        SELECT *, abs(qr - qf) AS dq, abs(rr - rf) AS dr, abs(sr - (-qf - rf)) AS ds
        FROM (SELECT *, floor(qf + 0.5) AS qr, floor(rf + 0.5) AS rr, floor(-qf - rf + 0.5) AS sr FROM zone_centers)
    )
),
zone_disks AS (
    SELECT kind, list_pos, label,
        (cq + a.dq + 1073741824) * 2147483648 + (cr + b.dr + 1073741824) AS cell
    FROM zone_center_cells,
         (SELECT range::BIGINT AS dq FROM range(-3, 4)) a,
         (SELECT range::BIGINT AS dr FROM range(-3, 4)) b
    WHERE greatest(abs(a.dq), abs(b.dr), abs(a.dq + b.dr)) <= rings
),
auth_cover AS (
    SELECT cell, arg_min(label, list_pos) AS zone, min(list_pos) AS list_pos
    FROM zone_disks WHERE kind = 'authorized' GROUP BY cell
),
restr_cover AS (
    SELECT cell, arg_max(label, list_pos) AS zone, max(list_pos) AS list_pos
    FROM zone_disks WHERE kind = 'restricted' GROUP BY cell
),
enriched AS (
    SELECT p.truck_id, p.timestamp, p.latitude, p.longitude,
        CASE WHEN isnan(p.speed_kmh) THEN NULL ELSE p.speed_kmh END AS speed_kmh,
        p.cell,
        coalesce(a.zone, 'unknown') AS zone,
        split_part(coalesce(a.zone, 'unknown'), ':', 1) AS zone_type,
        coalesce(r.zone, '') AS restricted_violation,
        hour(p.timestamp)::INTEGER AS hour,
        p.timestamp::DATE AS date,
        p.received_at
    FROM grid_cells p
    LEFT JOIN auth_cover a ON p.cell = a.cell
    LEFT JOIN restr_cover r ON p.cell = r.cell
)"""

_FEATURE_CTES = """,
features AS (
    SELECT truck_id, date,
        count(*)::BIGINT AS n_pings,
        max(CASE WHEN restricted_violation <> '' THEN restricted_violation END) AS restricted_zone_hit,
        coalesce(count_if(restricted_violation <> ''), 0)::BIGINT AS restricted_ping_count,
        coalesce(count_if(hour < 7 OR hour > 18), 0)::BIGINT AS off_hours_pings,
        coalesce(count_if(zone = 'unknown' AND speed_kmh < 5), 0)::BIGINT AS dwell_unknown_pings,
        count(DISTINCT cell)::BIGINT AS unique_cells_visited,
        count(DISTINCT zone)::BIGINT AS unique_zones_visited,
        round(sum(speed_kmh::DECIMAL(24, 6)) / count(speed_kmh), 1)::DOUBLE AS avg_speed
    FROM enriched GROUP BY truck_id, date
),
baseline AS (
    SELECT quantile_cont(dwell_unknown_pings::DOUBLE, 0.5) AS dwell_unknown_p50,
           quantile_cont(dwell_unknown_pings::DOUBLE, 0.9) AS dwell_unknown_p90,
           quantile_cont(dwell_unknown_pings::DOUBLE, 0.95) AS dwell_unknown_p95
    FROM features
)"""

_SCORE_CTES = """,
scored_raw AS (
    SELECT f.*, coalesce(b.dwell_unknown_p90, 5.0) AS p90,
        CASE WHEN restricted_ping_count >= 3 THEN 1.0::DOUBLE
             WHEN off_hours_pings > 5 THEN 0.85::DOUBLE ELSE 0.0::DOUBLE END AS rule_raw,
        CASE WHEN dwell_unknown_pings > coalesce(b.dwell_unknown_p90, 5.0)
             THEN least(1.0::DOUBLE, 0.5::DOUBLE + 0.25::DOUBLE
                  * (dwell_unknown_pings::DOUBLE / greatest(coalesce(b.dwell_unknown_p90, 5.0), 1.0::DOUBLE) - 1.0::DOUBLE))
             ELSE 0.0::DOUBLE END AS stat_raw
    FROM features f, baseline b
),
decisions AS (
    SELECT truck_id, date,
        greatest(rule_raw, 0.7::DOUBLE * stat_raw) >= 0.55 AS is_anomaly,
        CASE WHEN greatest(rule_raw, 0.7::DOUBLE * stat_raw) >= 0.85 THEN 'high'
             WHEN greatest(rule_raw, 0.7::DOUBLE * stat_raw) >= 0.55 THEN 'medium'
             WHEN greatest(rule_raw, 0.7::DOUBLE * stat_raw) >= 0.30 THEN 'low' ELSE 'none' END AS severity,
        CASE WHEN restricted_ping_count >= 3 THEN 'restricted_zone:' || restricted_zone_hit
             WHEN off_hours_pings > 5 THEN 'off_hours_activity:' || off_hours_pings || '_pings'
             WHEN stat_raw > 0.55 THEN 'excessive_dwell_unknown:' || dwell_unknown_pings || '_pings'
             ELSE 'none' END AS primary_reason,
        floor(rule_raw * 1000 + 0.5) / 1000 AS rule_score,
        floor(stat_raw * 1000 + 0.5) / 1000 AS statistical_score,
        floor(greatest(rule_raw, 0.7::DOUBLE * stat_raw) * 1000 + 0.5) / 1000 AS final_score,
        struct_pack(
            restricted_violation := CASE WHEN restricted_ping_count >= 3
                THEN struct_pack(zone := restricted_zone_hit, ping_count := restricted_ping_count) END,
            off_hours := CASE WHEN off_hours_pings > 5 THEN struct_pack(pings := off_hours_pings) END,
            dwell_outlier := CASE WHEN stat_raw > 0.55
                THEN struct_pack(pings := dwell_unknown_pings, fleet_p90 := p90) END
        ) AS evidence,
        greatest(rule_raw, 0.7::DOUBLE * stat_raw) AS final_raw,
        n_pings, restricted_zone_hit, restricted_ping_count, off_hours_pings, dwell_unknown_pings,
        unique_cells_visited, unique_zones_visited, avg_speed
    FROM scored_raw
),
pairs AS (
    SELECT d.*, l.is_anomaly AS label_anomaly, l.anomaly_type
    FROM decisions d JOIN (SELECT DISTINCT * FROM day_labels) l
      ON d.truck_id = l.truck_id AND d.date = l.date
)"""


def _with(*parts: str) -> str:
    return "WITH " + "".join(parts).lstrip()


ASSIGN_CELLS_SQL = _with(_GRID_CTES) + """
SELECT truck_id, timestamp, latitude, longitude, cell FROM grid_cells"""

AUTHORIZED_CELLS_SQL = _with(_GRID_CTES) + """
SELECT cell, zone, list_pos FROM auth_cover"""

RESTRICTED_CELLS_SQL = _with(_GRID_CTES) + """
SELECT cell, zone, list_pos FROM restr_cover"""

ENRICHED_PINGS_SQL = _with(_GRID_CTES) + """
SELECT * EXCLUDE (received_at) FROM enriched"""

FLAG_PINGS_SQL = _with(_GRID_CTES) + """
SELECT truck_id, timestamp, zone, restricted_violation,
    restricted_violation <> '' AS is_restricted,
    coalesce(hour < 7 OR hour > 18, false) AS is_off_hours,
    coalesce(zone = 'unknown' AND speed_kmh < 5, false) AS is_dwell
FROM enriched"""

TRUCK_DAY_FEATURES_SQL = _with(_GRID_CTES, _FEATURE_CTES) + """
SELECT * FROM features"""

FLEET_BASELINE_SQL = _with(_GRID_CTES, _FEATURE_CTES) + """
SELECT * FROM baseline"""

BASELINE_HISTORY_SQL = _with(_GRID_CTES, _FEATURE_CTES) + """
SELECT date, count(*)::BIGINT AS truck_days,
    quantile_cont(dwell_unknown_pings::DOUBLE, 0.5) AS dwell_p50,
    quantile_cont(dwell_unknown_pings::DOUBLE, 0.9) AS dwell_p90,
    quantile_cont(dwell_unknown_pings::DOUBLE, 0.95) AS dwell_p95
FROM features GROUP BY date"""

DECISIONS_SQL = _with(_GRID_CTES, _FEATURE_CTES, _SCORE_CTES) + """
SELECT * EXCLUDE (final_raw) FROM decisions"""

EVALUATE_DETECTION_SQL = _with(_GRID_CTES, _FEATURE_CTES, _SCORE_CTES) + """
, counts AS (
    SELECT count(*)::BIGINT AS total_truck_days,
        coalesce(count_if(is_anomaly AND label_anomaly), 0)::BIGINT AS true_positives,
        coalesce(count_if(is_anomaly AND NOT label_anomaly), 0)::BIGINT AS false_positives,
        coalesce(count_if(NOT is_anomaly AND label_anomaly), 0)::BIGINT AS false_negatives,
        coalesce(count_if(NOT is_anomaly AND NOT label_anomaly), 0)::BIGINT AS true_negatives
    FROM pairs
), ratios AS (
    SELECT *, true_positives::DOUBLE / greatest(true_positives + false_positives, 1) AS p,
        true_positives::DOUBLE / greatest(true_positives + false_negatives, 1) AS r
    FROM counts
)
SELECT total_truck_days, true_positives, false_positives, false_negatives, true_negatives,
    floor(p * 1000 + 0.5) / 1000 AS precision, floor(r * 1000 + 0.5) / 1000 AS recall,
    floor(2 * p * r / greatest(p + r, 0.001) * 1000 + 0.5) / 1000 AS f1
FROM ratios"""

RECALL_BY_ANOMALY_TYPE_SQL = _with(_GRID_CTES, _FEATURE_CTES, _SCORE_CTES) + """
SELECT anomaly_type, count(*)::BIGINT AS labelled, coalesce(count_if(is_anomaly), 0)::BIGINT AS detected,
    floor(count_if(is_anomaly)::DOUBLE / count(*) * 1000 + 0.5) / 1000 AS recall
FROM pairs WHERE label_anomaly GROUP BY anomaly_type"""

PRECISION_RECALL_BY_CUTOFF_SQL = _with(_GRID_CTES, _FEATURE_CTES, _SCORE_CTES) + """
, cut AS (SELECT k / 20 AS cutoff FROM range(6, 21) t(k)),
graded AS (
    SELECT cutoff,
        coalesce(count_if(final_raw >= cutoff AND label_anomaly), 0)::BIGINT AS tp,
        coalesce(count_if(final_raw >= cutoff AND NOT label_anomaly), 0)::BIGINT AS fp,
        coalesce(count_if(final_raw < cutoff AND label_anomaly), 0)::BIGINT AS fn
    FROM cut, pairs GROUP BY cutoff
)
SELECT cutoff, tp, fp, fn,
    floor(tp::DOUBLE / greatest(tp + fp, 1) * 1000 + 0.5) / 1000 AS precision,
    floor(tp::DOUBLE / greatest(tp + fn, 1) * 1000 + 0.5) / 1000 AS recall
FROM graded"""

DETECTION_ERRORS_SQL = _with(_GRID_CTES, _FEATURE_CTES, _SCORE_CTES) + """
SELECT truck_id, date,
    CASE WHEN is_anomaly THEN 'false_positive' ELSE 'false_negative' END AS outcome,
    anomaly_type, severity, final_score, primary_reason
FROM pairs WHERE is_anomaly <> label_anomaly"""

CONFUSION_BY_TYPE_AND_SEVERITY_SQL = _with(_GRID_CTES, _FEATURE_CTES, _SCORE_CTES) + """
SELECT CASE WHEN NOT label_anomaly THEN 'normal' ELSE anomaly_type END AS label_type, severity,
    count(*)::BIGINT AS truck_days
FROM pairs GROUP BY 1, 2"""

LABEL_COVERAGE_SQL = _with(_GRID_CTES, _FEATURE_CTES, _SCORE_CTES) + """
SELECT
    (SELECT count(*) FROM day_labels)::BIGINT AS labels,
    (SELECT count(*) FROM decisions)::BIGINT AS decisions,
    (SELECT count(*) FROM decisions d JOIN day_labels l ON d.truck_id = l.truck_id AND d.date = l.date)::BIGINT AS paired,
    (SELECT count(*) FROM day_labels l WHERE NOT EXISTS
        (SELECT 1 FROM decisions d WHERE d.truck_id = l.truck_id AND d.date = l.date))::BIGINT AS labels_without_decision,
    (SELECT count(*) FROM decisions d WHERE NOT EXISTS
        (SELECT 1 FROM day_labels l WHERE d.truck_id = l.truck_id AND d.date = l.date))::BIGINT AS decisions_without_label"""

LABEL_PROFILE_SQL = """
SELECT is_anomaly, anomaly_type, count(*)::BIGINT AS truck_days,
    floor(count(*)::DOUBLE / (SELECT count(*) FROM day_labels) * 10000 + 0.5) / 10000 AS share
FROM day_labels GROUP BY is_anomaly, anomaly_type"""

HIGH_SEVERITY_SQL = _with(_GRID_CTES, _FEATURE_CTES, _SCORE_CTES) + """
SELECT truck_id, date, final_score, primary_reason FROM decisions
WHERE severity = 'high' ORDER BY truck_id, date"""

SEVERITY_SUMMARY_SQL = _with(_GRID_CTES, _FEATURE_CTES, _SCORE_CTES) + """
SELECT count(*)::BIGINT AS total_truck_days, coalesce(count_if(is_anomaly), 0)::BIGINT AS flagged,
    coalesce(count_if(severity = 'high'), 0)::BIGINT AS high, coalesce(count_if(severity = 'medium'), 0)::BIGINT AS medium,
    coalesce(count_if(severity = 'low'), 0)::BIGINT AS low, coalesce(count_if(severity = 'none'), 0)::BIGINT AS none
FROM decisions"""

DAILY_SEVERITY_COUNTS_SQL = _with(_GRID_CTES, _FEATURE_CTES, _SCORE_CTES) + """
SELECT date, count(*)::BIGINT AS truck_days, coalesce(count_if(is_anomaly), 0)::BIGINT AS flagged,
    coalesce(count_if(severity = 'high'), 0)::BIGINT AS high, coalesce(count_if(severity = 'medium'), 0)::BIGINT AS medium,
    coalesce(count_if(severity = 'low'), 0)::BIGINT AS low,
    floor(100.0 * count_if(is_anomaly) / count(*) * 10 + 0.5) / 10 AS flagged_pct
FROM decisions GROUP BY date"""

TRUCK_RISK_RANKING_SQL = _with(_GRID_CTES, _FEATURE_CTES, _SCORE_CTES) + """
, per_truck AS (
    SELECT truck_id, count(*)::BIGINT AS days, coalesce(count_if(is_anomaly), 0)::BIGINT AS flagged_days,
        coalesce(count_if(severity = 'high'), 0)::BIGINT AS high_days, max(final_score) AS max_final_score
    FROM decisions GROUP BY truck_id
)
SELECT (row_number() OVER (ORDER BY flagged_days DESC, high_days DESC, truck_id))::INTEGER AS rank,
    truck_id, days, flagged_days, high_days, max_final_score
FROM per_truck ORDER BY rank LIMIT 20"""

REASON_CODE_COUNTS_SQL = _with(_GRID_CTES, _FEATURE_CTES, _SCORE_CTES) + """
SELECT split_part(primary_reason, ':', 1) AS reason_code, severity,
    count(*)::BIGINT AS truck_days, count(DISTINCT truck_id)::BIGINT AS trucks
FROM decisions GROUP BY 1, 2"""

NORMAL_DAYS_SQL = _with(_GRID_CTES, _FEATURE_CTES, _SCORE_CTES) + """
SELECT DISTINCT truck_id, date FROM enriched e
WHERE NOT EXISTS (SELECT 1 FROM decisions d WHERE d.truck_id = e.truck_id AND d.date = e.date AND d.is_anomaly)"""

ZONE_COVERAGE_SQL = _with(_GRID_CTES) + """
SELECT count(*)::BIGINT AS total_pings, coalesce(count_if(zone <> 'unknown'), 0)::BIGINT AS authorized_pings,
    floor(100.0 * count_if(zone <> 'unknown') / count(*) * 10 + 0.5) / 10 AS authorized_pct,
    coalesce(count_if(restricted_violation <> ''), 0)::BIGINT AS restricted_hits
FROM enriched"""

RESTRICTED_ZONE_INCIDENTS_SQL = _with(_GRID_CTES, _FEATURE_CTES, _SCORE_CTES) + """
, inside AS (SELECT restricted_violation AS zone, truck_id, date FROM enriched WHERE restricted_violation <> '')
SELECT i.zone, count(*)::BIGINT AS pings, count(DISTINCT i.truck_id)::BIGINT AS trucks,
    count(DISTINCT (i.truck_id, i.date))::BIGINT AS truck_days,
    count(DISTINCT CASE WHEN d.restricted_ping_count >= 3 AND d.restricted_zone_hit = i.zone
                        THEN (i.truck_id, i.date) END)::BIGINT AS rule_days
FROM inside i JOIN decisions d ON d.truck_id = i.truck_id AND d.date = i.date
GROUP BY i.zone"""

TELEMETRY_PROFILE_SQL = """
SELECT count(*)::BIGINT AS pings, count(DISTINCT truck_id)::BIGINT AS trucks,
    count(DISTINCT timestamp::DATE)::BIGINT AS days, min(timestamp) AS first_ts, max(timestamp) AS last_ts,
    count_if(epoch(received_at) - (epoch(timestamp) - 3600) > 86400)::BIGINT AS late_rows
FROM gps_pings"""

TRAJECTORY_CENTERS_SQL = """
SELECT truck_id, timestamp::DATE AS date,
    avg(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN latitude END) AS center_lat,
    avg(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN longitude END) AS center_lon,
    coalesce(count_if(latitude IS NOT NULL AND longitude IS NOT NULL), 0)::BIGINT AS n_positions
FROM gps_pings GROUP BY 1, 2"""

_FIX_PAIRS_CTES = """
fixes AS (
    SELECT truck_id, timestamp::DATE AS date, timestamp, latitude, longitude
    FROM gps_pings
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
fix_pairs AS (
    SELECT truck_id, date,
        lag(latitude) OVER w AS lat1, lag(longitude) OVER w AS lon1, lag(timestamp) OVER w AS ts1,
        latitude AS lat2, longitude AS lon2, timestamp AS ts2
    FROM fixes
    WINDOW w AS (PARTITION BY truck_id, date ORDER BY timestamp, latitude, longitude)
),
legs AS (
    SELECT truck_id, date,
        2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(lat2 - lat1) / 2), 2)
            + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2)))) AS km,
        date_diff('second', ts1, ts2) AS gap_s
    FROM fix_pairs WHERE lat1 IS NOT NULL
)"""

TRUCK_DAY_DISTANCE_SQL = "WITH " + _FIX_PAIRS_CTES + """
, counts AS (
    SELECT truck_id, timestamp::DATE AS date,
        coalesce(count_if(speed_kmh >= 5 AND NOT isnan(speed_kmh)), 0)::BIGINT AS moving_pings,
        coalesce(count_if(speed_kmh < 5 AND NOT isnan(speed_kmh)), 0)::BIGINT AS stopped_pings
    FROM gps_pings GROUP BY 1, 2
)
SELECT c.truck_id, c.date, coalesce((SELECT sum(km) FROM legs l WHERE l.truck_id = c.truck_id AND l.date = c.date), 0.0)
    AS distance_km, moving_pings, stopped_pings
FROM counts c"""

IMPLIED_SPEED_VIOLATIONS_SQL = "WITH " + _FIX_PAIRS_CTES + """
, graded_legs AS (SELECT *, km > 0 AND (gap_s = 0 OR km / (gap_s / 3600.0) > 200) AS jump FROM legs)
SELECT truck_id, date, count(*)::BIGINT AS pairs, coalesce(count_if(jump), 0)::BIGINT AS jumps,
    max(CASE WHEN jump THEN km END) AS max_jump_km
FROM graded_legs GROUP BY 1, 2"""

SHIFT_BOUNDS_SQL = """
SELECT truck_id, timestamp::DATE AS date, min(timestamp) AS first_ping, max(timestamp) AS last_ping,
    date_diff('second', min(timestamp), max(timestamp)) / 60.0 AS span_minutes,
    coalesce(count_if(hour(timestamp) BETWEEN 7 AND 18), 0)::BIGINT AS work_pings,
    coalesce(count_if(NOT hour(timestamp) BETWEEN 7 AND 18), 0)::BIGINT AS off_hours_pings
FROM gps_pings GROUP BY 1, 2"""

RESTRICTED_ZONE_VISITS_SQL = _with(_GRID_CTES) + """
, ordered AS (
    SELECT *, CASE WHEN restricted_violation IS DISTINCT FROM
        lag(restricted_violation) OVER w THEN 1 ELSE 0 END AS new_run,
        row_number() OVER w AS rn
    FROM enriched
    WINDOW w AS (PARTITION BY truck_id, date ORDER BY timestamp, latitude, longitude, speed_kmh)
), runs AS (
    SELECT *, sum(CASE WHEN rn = 1 THEN 1 ELSE new_run END) OVER (
        PARTITION BY truck_id, date ORDER BY timestamp, latitude, longitude, speed_kmh
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
    FROM ordered
)
SELECT truck_id, date, max(restricted_violation) AS zone, min(timestamp) AS entry_ts, max(timestamp) AS exit_ts,
    count(*)::BIGINT AS pings, date_diff('second', min(timestamp), max(timestamp)) / 60.0 AS duration_min
FROM runs WHERE restricted_violation <> '' GROUP BY truck_id, date, run_id"""

UNKNOWN_DWELL_EPISODES_SQL = _with(_GRID_CTES) + """
, flagged AS (SELECT *, coalesce(zone = 'unknown' AND speed_kmh < 5, false) AS dwell FROM enriched),
ordered AS (
    SELECT *, CASE WHEN dwell IS DISTINCT FROM lag(dwell) OVER w THEN 1 ELSE 0 END AS new_run
    FROM flagged
    WINDOW w AS (PARTITION BY truck_id, date ORDER BY timestamp, latitude, longitude, speed_kmh, zone)
), runs AS (
    SELECT *, sum(new_run) OVER (PARTITION BY truck_id, date ORDER BY timestamp, latitude, longitude, speed_kmh, zone
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
    FROM ordered
)
SELECT truck_id, date, min(timestamp) AS start_ts, max(timestamp) AS end_ts, count(*)::BIGINT AS pings,
    date_diff('second', min(timestamp), max(timestamp)) / 60.0 AS duration_min,
    avg(latitude) FILTER (longitude IS NOT NULL) AS center_lat,
    avg(longitude) FILTER (latitude IS NOT NULL) AS center_lon
FROM runs WHERE dwell GROUP BY truck_id, date, run_id"""

ZONE_TRANSITION_MATRIX_SQL = _with(_GRID_CTES) + """
, known AS (
    SELECT truck_id, date, zone, lag(zone) OVER (PARTITION BY truck_id, date
        ORDER BY timestamp, latitude, longitude, zone) AS prev_zone
    FROM enriched WHERE zone <> 'unknown'
)
SELECT prev_zone AS from_zone, zone AS to_zone, count(*)::BIGINT AS transitions,
    count(DISTINCT (truck_id, date))::BIGINT AS truck_days
FROM known WHERE prev_zone IS NOT NULL AND prev_zone <> zone GROUP BY 1, 2"""

SITE_VISIT_COUNTS_SQL = _with(_GRID_CTES) + """
SELECT zone, date, count(*)::BIGINT AS pings, count(DISTINCT truck_id)::BIGINT AS trucks,
    min(timestamp) AS first_ts, max(timestamp) AS last_ts, coalesce(count_if(speed_kmh < 5), 0)::BIGINT AS stopped_pings
FROM enriched WHERE zone <> 'unknown' GROUP BY zone, date"""

HOURLY_ACTIVITY_PROFILE_SQL = _with(_GRID_CTES) + """
SELECT zone_type, hour, count(*)::BIGINT AS pings, coalesce(count_if(speed_kmh >= 5), 0)::BIGINT AS moving_pings,
    count(DISTINCT truck_id)::BIGINT AS trucks, count(DISTINCT (truck_id, date))::BIGINT AS truck_days
FROM enriched GROUP BY zone_type, hour"""

CELL_HEATMAP_SQL = _with(_GRID_CTES) + """
SELECT cell, count(*)::BIGINT AS pings, count(DISTINCT truck_id)::BIGINT AS trucks,
    coalesce(count_if(speed_kmh < 5), 0)::BIGINT AS slow_pings, max(zone) AS zone, max(restricted_violation) AS restricted_violation
FROM enriched WHERE cell IS NOT NULL GROUP BY cell"""

PING_QUALITY_REPORT_SQL = """
WITH rows AS (
    SELECT timestamp::DATE AS date, truck_id, timestamp, latitude, longitude, speed_kmh, received_at FROM gps_pings
)
SELECT date, count(*)::BIGINT AS pings,
    (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rows r2 WHERE r2.date = r.date)))::BIGINT AS repeated_rows,
    coalesce(count_if(latitude IS NULL OR longitude IS NULL), 0)::BIGINT AS null_position,
    coalesce(count_if(NOT latitude BETWEEN -90 AND 90 OR NOT longitude BETWEEN -180 AND 180), 0)::BIGINT AS out_of_range,
    coalesce(count_if(latitude = 0 AND longitude = 0), 0)::BIGINT AS zero_position,
    coalesce(count_if(speed_kmh IS NULL OR isnan(speed_kmh) OR speed_kmh < 0), 0)::BIGINT AS bad_speed,
    count_if(epoch(received_at) - (epoch(timestamp) - 3600) > 86400)::BIGINT AS late_rows
FROM rows r GROUP BY date"""

LATE_PING_REPORT_SQL = """
WITH d AS (SELECT timestamp::DATE AS date, epoch(received_at) - (epoch(timestamp) - 3600) AS delay FROM gps_pings)
SELECT date,
    CASE WHEN delay < 60 THEN 'under_1m' WHEN delay < 3600 THEN '1m_to_1h' WHEN delay < 86400 THEN '1h_to_24h'
         WHEN delay < 604800 THEN '1d_to_7d' ELSE 'over_7d' END AS band,
    count(*)::BIGINT AS pings, max(delay)::DOUBLE AS max_delay_s
FROM d GROUP BY 1, 2"""

_STOP_CTES = """
stops AS (
    SELECT route_id, seq, min(truck_id) AS truck_id, min(service_date) AS service_date,
        min(trim(stop_name)) AS stop_name,
        min(CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN struct_pack(lat := lat, lon := lon) END) AS pos
    FROM route_stops GROUP BY route_id, seq
),
stop_legs AS (
    SELECT route_id, seq AS from_seq, pos.lat AS from_lat, pos.lon AS from_lon,
        lead(seq) OVER w AS to_seq, lead(pos.lat) OVER w AS to_lat, lead(pos.lon) OVER w AS to_lon
    FROM stops WINDOW w AS (PARTITION BY route_id ORDER BY seq)
),
legs_km AS (
    SELECT *, 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(to_lat - from_lat) / 2), 2)
            + cos(radians(from_lat)) * cos(radians(to_lat)) * pow(sin(radians(to_lon - from_lon) / 2), 2)))) AS km
    FROM stop_legs WHERE to_seq IS NOT NULL
),
route_leg_rows AS (
    SELECT route_id, from_seq, to_seq, from_lat, from_lon, to_lat, to_lon, km,
        CASE WHEN km IS NOT NULL THEN greatest(10, floor(km / 35 * 60))::INTEGER END AS travel_minutes,
        CASE WHEN km IS NOT NULL THEN greatest(5, floor(greatest(10, floor(km / 35 * 60)) / 2))::INTEGER END AS n_pings
    FROM legs_km
)"""

ROUTE_LEGS_SQL = "WITH " + _STOP_CTES + """
SELECT * FROM route_leg_rows"""

DENSIFY_LEGS_SQL = "WITH " + _STOP_CTES + """
SELECT route_id, from_seq, i::INTEGER AS i,
    from_lat + (to_lat - from_lat) * (i::DOUBLE / greatest(n_pings - 1, 1)) AS lat,
    from_lon + (to_lon - from_lon) * (i::DOUBLE / greatest(n_pings - 1, 1)) AS lon
FROM route_leg_rows, range(0, n_pings) t(i)
WHERE n_pings IS NOT NULL"""

PLANNED_ROUTE_DISTANCE_SQL = "WITH " + _STOP_CTES + """
SELECT s.route_id, min(s.truck_id) AS truck_id, min(s.service_date) AS service_date,
    count(*)::BIGINT AS stops,
    coalesce((SELECT count(*) FROM route_leg_rows l WHERE l.route_id = s.route_id), 0)::BIGINT AS legs,
    coalesce((SELECT sum(km) FROM route_leg_rows l WHERE l.route_id = s.route_id), 0.0) AS planned_km,
    coalesce((SELECT sum(travel_minutes) FROM route_leg_rows l WHERE l.route_id = s.route_id), 0)::BIGINT
        AS planned_minutes,
    coalesce(count_if(s.pos IS NULL), 0)::BIGINT AS missing_positions
FROM stops s GROUP BY s.route_id"""

WEEKLY_TRUCK_SUMMARY_SQL = _with(_GRID_CTES, _FEATURE_CTES, _SCORE_CTES) + """
, """ + _FIX_PAIRS_CTES.strip() + """
, dist AS (SELECT truck_id, date, sum(km) AS km FROM legs GROUP BY 1, 2)
SELECT d.truck_id, (d.date - CAST(isodow(d.date) - 1 AS INTEGER))::DATE AS week_start,
    count(*)::BIGINT AS days, sum(n_pings)::BIGINT AS pings, sum(coalesce(km, 0.0)) AS distance_km,
    coalesce(count_if(is_anomaly), 0)::BIGINT AS flagged_days, coalesce(count_if(severity = 'high'), 0)::BIGINT AS high_days
FROM decisions d LEFT JOIN dist x ON x.truck_id = d.truck_id AND x.date = d.date
GROUP BY 1, 2"""

LATE_PING_DECISION_CHANGES_SQL = _with(_GRID_CTES) + """
, views AS (
    SELECT 'final' AS v, * FROM enriched
    UNION ALL
    SELECT 'early', * FROM enriched
    WHERE epoch(received_at) <= epoch((date + INTERVAL 1 DAY)::TIMESTAMP) + 5 * 3600
), feats AS (
    SELECT v, truck_id, date, count(*)::BIGINT AS n,
        count_if(restricted_violation <> '') AS rpc,
        count_if(hour < 7 OR hour > 18) AS off,
        count_if(zone = 'unknown' AND speed_kmh < 5) AS dwell
    FROM views GROUP BY 1, 2, 3
), scored AS (
    SELECT *, greatest(CASE WHEN rpc >= 3 THEN 1.0 WHEN off > 5 THEN 0.85 ELSE 0.0 END,
        0.7 * CASE WHEN dwell > 5 THEN least(1.0, 0.5 + 0.25 * (dwell / 5.0 - 1)) ELSE 0.0 END) AS final
    FROM feats
), graded AS (
    SELECT *, final >= 0.55 AS flag,
        CASE WHEN final >= 0.85 THEN 'high' WHEN final >= 0.55 THEN 'medium' WHEN final >= 0.30 THEN 'low'
             ELSE 'none' END AS severity
    FROM scored
)
SELECT f.truck_id, f.date, e.severity AS early_severity, f.severity AS final_severity,
    coalesce(e.n, 0)::BIGINT AS early_pings, f.n AS final_pings
FROM graded f LEFT JOIN graded e ON e.v = 'early' AND e.truck_id = f.truck_id AND e.date = f.date
WHERE f.v = 'final' AND (e.n IS NULL OR e.flag <> f.flag OR e.severity <> f.severity)"""

DAILY_INCREMENTAL_DETECTION_SQL = _with(_GRID_CTES) + """
, day_pings AS (SELECT * FROM enriched WHERE date = DATE '2025-03-12'),
feats AS (
    SELECT truck_id, date, count(*)::BIGINT AS n_pings,
        max(CASE WHEN restricted_violation <> '' THEN restricted_violation END) AS hit,
        coalesce(count_if(restricted_violation <> ''), 0)::BIGINT AS restricted_ping_count,
        coalesce(count_if(hour < 7 OR hour > 18), 0)::BIGINT AS off_hours_pings,
        coalesce(count_if(zone = 'unknown' AND speed_kmh < 5), 0)::BIGINT AS dwell_unknown_pings
    FROM day_pings GROUP BY 1, 2
), raw AS (
    SELECT *, CASE WHEN restricted_ping_count >= 3 THEN 1.0 WHEN off_hours_pings > 5 THEN 0.85 ELSE 0.0 END AS r,
        CASE WHEN dwell_unknown_pings > 5 THEN least(1.0, 0.5 + 0.25 * (dwell_unknown_pings / 5.0 - 1)) ELSE 0.0 END AS s
    FROM feats
)
SELECT truck_id, date, greatest(r, 0.7 * s) >= 0.55 AS is_anomaly,
    CASE WHEN greatest(r, 0.7 * s) >= 0.85 THEN 'high' WHEN greatest(r, 0.7 * s) >= 0.55 THEN 'medium'
         WHEN greatest(r, 0.7 * s) >= 0.30 THEN 'low' ELSE 'none' END AS severity,
    CASE WHEN restricted_ping_count >= 3 THEN 'restricted_zone:' || hit
         WHEN off_hours_pings > 5 THEN 'off_hours_activity:' || off_hours_pings || '_pings'
         WHEN s > 0.55 THEN 'excessive_dwell_unknown:' || dwell_unknown_pings || '_pings' ELSE 'none' END AS primary_reason,
    floor(r * 1000 + 0.5) / 1000 AS rule_score, floor(s * 1000 + 0.5) / 1000 AS statistical_score,
    floor(greatest(r, 0.7 * s) * 1000 + 0.5) / 1000 AS final_score,
    n_pings, restricted_ping_count, off_hours_pings, dwell_unknown_pings
FROM raw"""

DEDUP_PINGS_SQL = """
WITH g AS (
    SELECT truck_id, timestamp, latitude, longitude, speed_kmh, min(received_at) AS received_at, count(*)::BIGINT AS copies
    FROM gps_pings GROUP BY ALL
)
SELECT truck_id, timestamp,
    CASE WHEN latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 THEN latitude END AS latitude,
    CASE WHEN latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 THEN longitude END AS longitude,
    CASE WHEN isnan(speed_kmh) THEN NULL ELSE speed_kmh END AS speed_kmh, received_at, copies
FROM g"""

ZONE_LAYER_SQL = _with(_GRID_CTES) + """
SELECT 'authorized' AS kind, list_pos, loc.name AS name, loc.type AS type, loc.lat AS lat, loc.lon AS lon,
    NULL::DOUBLE AS radius_m FROM catalog_auth
UNION ALL
SELECT 'restricted', list_pos, loc.name, loc.type, loc.lat, loc.lon, loc.radius_km * 1000 FROM catalog_restr"""

LOAD_ZONE_CATALOG_SQL = _with(_GRID_CTES) + """
SELECT 'authorized' AS kind, list_pos, loc.name AS name, loc.type AS type, loc.lat AS lat, loc.lon AS lon,
    NULL::DOUBLE AS radius_km FROM catalog_auth
UNION ALL
SELECT 'restricted', list_pos, loc.name, loc.type, loc.lat, loc.lon, loc.radius_km FROM catalog_restr"""

COMBINE_LOCATIONS_SQL = """
WITH parts AS (
    SELECT 0 AS grp, 1 AS i, 'depot' AS category, depot AS loc FROM zone_catalog
    UNION ALL SELECT 1, i, 'construction_sites', construction_sites[i] FROM zone_catalog,
        range(1, len(construction_sites) + 1) t(i)
    UNION ALL SELECT 2, i, 'quarries', quarries[i] FROM zone_catalog, range(1, len(quarries) + 1) t(i)
    UNION ALL SELECT 3, i, 'disposal_zones', disposal_zones[i] FROM zone_catalog, range(1, len(disposal_zones) + 1) t(i)
)
SELECT (row_number() OVER (ORDER BY grp, i) - 1)::INTEGER AS pos, category,
    loc.name AS name, loc.lat AS lat, loc.lon AS lon, loc.type AS type
FROM parts"""

ZONE_OVERLAPS_SQL = _with(_GRID_CTES) + """
, d AS (SELECT DISTINCT kind, list_pos, cell FROM zone_disks)
SELECT a.kind AS a_kind, a.list_pos AS a_pos, b.kind AS b_kind, b.list_pos AS b_pos, count(*)::BIGINT AS shared_cells
FROM d a JOIN d b ON a.cell = b.cell AND (a.kind, a.list_pos) < (b.kind, b.list_pos)
GROUP BY 1, 2, 3, 4"""

_UPLOAD_CTES = """
cleaned AS (
    SELECT file_name, line_no, line,
        CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^\ufeff', '')
             ELSE regexp_replace(line, '\r$', '') END AS clean
    FROM ping_uploads
),
fielded AS (
    SELECT *, string_split(clean, ',') AS f, len(string_split(clean, ',')) AS n FROM cleaned
),
parsed AS (
    SELECT file_name, line_no, line, clean, n,
        trim(f[1]) AS f0, trim(f[2]) AS f1, trim(f[3]) AS f2, trim(f[4]) AS f3, trim(f[5]) AS f4
    FROM fielded
),
typed AS (
    SELECT *,
        regexp_full_match(f0, '(?i)TRK-[0-9]{6}') AS truck_ok,
        CASE WHEN regexp_full_match(f1, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(replace(f1, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts,
        CASE WHEN regexp_full_match(f2, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(f2 AS DOUBLE) END AS lat,
        CASE WHEN regexp_full_match(f3, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(f3 AS DOUBLE) END AS lon,
        (f4 = '' OR f4 = 'NaN') AS speed_unknown,
        CASE WHEN regexp_full_match(f4, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(f4 AS DOUBLE) END AS speed
    FROM parsed
),
classified AS (
    SELECT *,
        CASE WHEN line_no = 1 THEN 'header'
             WHEN trim(clean) = '' THEN 'blank'
             WHEN n = 5 AND truck_ok AND ts IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
                  AND (speed_unknown OR speed IS NOT NULL) THEN 'valid'
             ELSE 'invalid' END AS kind
    FROM typed
)"""

INGEST_PING_UPLOADS_SQL = "WITH " + _UPLOAD_CTES.lstrip() + """
SELECT file_name, line_no, upper(f0) AS truck_id, ts AS timestamp, lat AS latitude, lon AS longitude,
    CASE WHEN speed_unknown THEN NULL ELSE speed END AS speed_kmh
FROM classified WHERE kind = 'valid'"""

UPLOAD_QUALITY_REPORT_SQL = "WITH " + _UPLOAD_CTES.lstrip() + """
SELECT file_name, count(*)::BIGINT AS lines, count_if(kind = 'valid')::BIGINT AS valid,
    count_if(kind = 'invalid')::BIGINT AS invalid, count_if(kind = 'blank')::BIGINT AS blank,
    coalesce(bool_or(line_no = 1 AND clean = 'truck_id,timestamp,latitude,longitude,speed_kmh'), false) AS header_ok,
    bool_or(suffix(line, chr(13))) AS crlf
FROM classified GROUP BY file_name"""

TRUCK_DAY_REPORT_SQL = _with(_GRID_CTES, _FEATURE_CTES, _SCORE_CTES) + """
, """ + _FIX_PAIRS_CTES.strip() + """
, dist AS (SELECT truck_id, date, sum(km) AS km FROM legs GROUP BY 1, 2),
bounds AS (
    SELECT truck_id, timestamp::DATE AS date, min(timestamp) AS first_ping, max(timestamp) AS last_ping,
        avg(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN latitude END) AS center_lat,
        avg(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN longitude END) AS center_lon
    FROM gps_pings GROUP BY 1, 2
)
SELECT d.truck_id, d.date, d.severity, d.final_score, d.primary_reason, coalesce(x.km, 0.0) AS distance_km,
    b.first_ping, b.last_ping, date_diff('second', b.first_ping, b.last_ping) / 60.0 AS span_minutes,
    b.center_lat, b.center_lon
FROM decisions d
LEFT JOIN dist x ON x.truck_id = d.truck_id AND x.date = d.date
LEFT JOIN bounds b ON b.truck_id = d.truck_id AND b.date = d.date"""

ROUTE_PLAN_ADHERENCE_SQL = _with(_GRID_CTES) + """
, stops AS (
    SELECT route_id, seq, min(truck_id) AS truck_id, min(service_date) AS service_date,
        min(trim(stop_name)) AS stop_name,
        min(CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN struct_pack(lat := lat, lon := lon) END) AS pos
    FROM route_stops GROUP BY route_id, seq
),
stop_frac AS (
    SELECT *, (sqrt(3) / 3 * (6371000 * radians(pos.lon - 8.371) * cos(radians(47.214)))
            - (6371000 * radians(pos.lat - 47.214)) / 3) / 200 AS qf,
        (2.0 / 3 * (6371000 * radians(pos.lat - 47.214))) / 200 AS rf
    FROM stops
),
stop_cells AS (
    SELECT route_id, seq, truck_id, service_date, stop_name, pos,
        CAST(CASE WHEN dq > dr AND dq > ds THEN -rr - sr ELSE qr END AS BIGINT) AS sq,
        CAST(CASE WHEN NOT (dq > dr AND dq > ds) AND dr > ds THEN -qr - sr ELSE rr END AS BIGINT) AS sr2
    FROM (
        SELECT *, abs(qr - qf) AS dq, abs(rr - rf) AS dr, abs(sr - (-qf - rf)) AS ds
        FROM (SELECT *, floor(qf + 0.5) AS qr, floor(rf + 0.5) AS rr, floor(-qf - rf + 0.5) AS sr FROM stop_frac)
    )
),
ping_axes AS (
    SELECT truck_id, timestamp::DATE AS date, timestamp,
        (cell // 2147483648) - 1073741824 AS pq, (cell % 2147483648) - 1073741824 AS pr
    FROM grid_cells WHERE cell IS NOT NULL
),
hits AS (
    SELECT s.route_id, s.seq, min(p.timestamp) AS first_visit
    FROM stop_cells s JOIN ping_axes p ON p.truck_id = s.truck_id AND p.date = s.service_date
    WHERE s.pos IS NOT NULL
      AND greatest(abs(p.pq - s.sq), abs(p.pr - s.sr2), abs(p.pq - s.sq + p.pr - s.sr2)) <= 3
    GROUP BY 1, 2
)
SELECT s.route_id, s.seq, s.stop_name,
    CASE WHEN s.pos IS NULL THEN NULL ELSE h.first_visit IS NOT NULL END AS visited,
    h.first_visit
FROM stop_cells s LEFT JOIN hits h ON h.route_id = s.route_id AND h.seq = s.seq"""

# Query name -> reference SQL, for the queries whose result SQL states exactly.
REFERENCE_SQL = {
    "assign_cells": ASSIGN_CELLS_SQL,
    "authorized_cells": AUTHORIZED_CELLS_SQL,
    "restricted_cells": RESTRICTED_CELLS_SQL,
    "publish_enriched_pings": ENRICHED_PINGS_SQL,
    "flag_pings": FLAG_PINGS_SQL,
    "truck_day_features": TRUCK_DAY_FEATURES_SQL,
    "fleet_baseline": FLEET_BASELINE_SQL,
    "baseline_history": BASELINE_HISTORY_SQL,
    "detect_anomalies": DECISIONS_SQL,
    "evaluate_detection": EVALUATE_DETECTION_SQL,
    "recall_by_anomaly_type": RECALL_BY_ANOMALY_TYPE_SQL,
    "precision_recall_by_cutoff": PRECISION_RECALL_BY_CUTOFF_SQL,
    "detection_errors": DETECTION_ERRORS_SQL,
    "confusion_by_type_and_severity": CONFUSION_BY_TYPE_AND_SEVERITY_SQL,
    "label_coverage": LABEL_COVERAGE_SQL,
    "label_profile": LABEL_PROFILE_SQL,
    "high_severity": HIGH_SEVERITY_SQL,
    "severity_summary": SEVERITY_SUMMARY_SQL,
    "daily_severity_counts": DAILY_SEVERITY_COUNTS_SQL,
    "truck_risk_ranking": TRUCK_RISK_RANKING_SQL,
    "reason_code_counts": REASON_CODE_COUNTS_SQL,
    "normal_days": NORMAL_DAYS_SQL,
    "zone_coverage": ZONE_COVERAGE_SQL,
    "restricted_zone_incidents": RESTRICTED_ZONE_INCIDENTS_SQL,
    "telemetry_profile": TELEMETRY_PROFILE_SQL,
    "trajectory_centers": TRAJECTORY_CENTERS_SQL,
    "truck_day_distance": TRUCK_DAY_DISTANCE_SQL,
    "implied_speed_violations": IMPLIED_SPEED_VIOLATIONS_SQL,
    "shift_bounds": SHIFT_BOUNDS_SQL,
    "restricted_zone_visits": RESTRICTED_ZONE_VISITS_SQL,
    "unknown_dwell_episodes": UNKNOWN_DWELL_EPISODES_SQL,
    "zone_transition_matrix": ZONE_TRANSITION_MATRIX_SQL,
    "site_visit_counts": SITE_VISIT_COUNTS_SQL,
    "hourly_activity_profile": HOURLY_ACTIVITY_PROFILE_SQL,
    "cell_heatmap": CELL_HEATMAP_SQL,
    "ping_quality_report": PING_QUALITY_REPORT_SQL,
    "late_ping_report": LATE_PING_REPORT_SQL,
    "weekly_truck_summary": WEEKLY_TRUCK_SUMMARY_SQL,
    "late_ping_decision_changes": LATE_PING_DECISION_CHANGES_SQL,
    "daily_incremental_detection": DAILY_INCREMENTAL_DETECTION_SQL,
    "zone_layer": ZONE_LAYER_SQL,
    "load_zone_catalog": LOAD_ZONE_CATALOG_SQL,
    "combine_locations": COMBINE_LOCATIONS_SQL,
    "zone_overlaps": ZONE_OVERLAPS_SQL,
    "upload_quality_report": UPLOAD_QUALITY_REPORT_SQL,
    "truck_day_report": TRUCK_DAY_REPORT_SQL,
}
