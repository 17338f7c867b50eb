-- Every delivery of a feed message, with plain names and typed values.
SELECT
    msg_id, msg_type, event_time, received_at,
    try_cast(trunc(cicid) AS BIGINT) AS cicid,
    try_cast(trunc(i94yr) AS INTEGER) AS year,
    try_cast(trunc(i94mon) AS INTEGER) AS month,
    nullif(i94port, '') AS port,
    try_cast(trunc(i94cit) AS INTEGER) AS origin,
    try_cast(trunc(i94bir) AS INTEGER) AS age,
    nullif(gender, '') AS gender,
    try_cast(trunc(i94visa) AS INTEGER) AS visa
FROM arrival_feed
