"""Film-catalogue analytics on Spark.

Reads a wide, denormalised feed of titles, alternative titles and credits; cleans and
deduplicates it; normalises it into eight related tables with stable long ids; applies
later delta batches idempotently; checks data quality; builds the votes-per-genre mart;
and answers the catalogue's ranking questions.  Everything runs as DataFrame and
Structured Streaming jobs.
"""
