-- Both collections as an outside source holds them.
SELECT * FROM outside_documents
