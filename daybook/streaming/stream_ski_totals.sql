SELECT * EXCLUDE (elevation_per_alpine) FROM {{ski_season_metrics}}
