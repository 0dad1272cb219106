"""Link waterbodies, counties and dams on Spark, for one area of interest or for millions."""
