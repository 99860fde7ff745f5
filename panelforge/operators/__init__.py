"""Generic panel operators: DataFrame -> DataFrame functions keyed by column names."""
