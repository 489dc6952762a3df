-- uses: records_of_ranked
FROM records_of_ranked
