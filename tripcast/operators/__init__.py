"""DataFrame-to-DataFrame operators: trips, cohorts, point-in-time joins, features, scoring, training, quality."""
