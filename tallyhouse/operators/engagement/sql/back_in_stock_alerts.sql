SELECT * FROM {{alerted_restocks}}
