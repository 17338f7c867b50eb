-- Each treated port with its nearest control, by trying every control.
-- uses: port_changes
WITH scaled AS (
    SELECT port, treated, origins_change,
           coalesce(COLUMNS('first_.*') / nullif(stddev_pop(COLUMNS('first_.*')) OVER (), 0), 0)
               AS '\0'
    FROM port_changes
)
SELECT t.port, c.port AS control_port,
       round(sqrt(pow(t.first_race - c.first_race, 2) + pow(t.first_origins - c.first_origins, 2)
                  + pow(t.first_size - c.first_size, 2)), 9) AS distance,
       t.origins_change AS treated_change, c.origins_change AS control_change
FROM scaled t LEFT JOIN scaled c ON NOT c.treated
WHERE t.treated
QUALIFY row_number() OVER (PARTITION BY t.port ORDER BY distance, c.port) = 1
