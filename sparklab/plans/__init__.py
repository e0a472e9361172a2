"""Ready-made jobs over the course tables: each takes a Spark session and the
folder holding the input tables, and returns its result DataFrame. Jobs that
also write outputs take an optional output folder (a fresh folder under the
shared checkpoint location by default)."""
