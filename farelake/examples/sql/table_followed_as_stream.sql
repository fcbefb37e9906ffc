$bronze_and_archive
