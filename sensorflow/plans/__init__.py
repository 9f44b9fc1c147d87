"""Named jobs: each takes ``(spark, folder)``, reads the sensor tables of the
folder and returns the job's result DataFrame."""
