"""DataFrame-to-DataFrame operators: joins, ranking, recommendation, alerts, keyed tables, graphs, ML."""
