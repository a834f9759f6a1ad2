"""The named jobs: ingestion, warehouse build, analyses, recommender, segments and data quality."""
