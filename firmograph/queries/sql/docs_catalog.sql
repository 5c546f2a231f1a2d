-- uses: text_documents
SELECT * EXCLUDE (family) FROM text_documents WHERE family = 'catalog'
