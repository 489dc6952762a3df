-- uses: records_of_ranking_of_readable_documents
FROM records_of_ranking_of_readable_documents
