-- uses: scan_documents
FROM scan_documents WHERE readable
