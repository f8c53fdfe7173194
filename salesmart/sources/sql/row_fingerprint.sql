-- Customers with a SHA-256 fingerprint of all six columns' JSON form.
SELECT code, "Name", "Address", "Phone", "Email", "BirthDate",
       left(sha256('{"code":' || COALESCE(CAST(code AS VARCHAR), 'null')
              || ',"Name":' || COALESCE(to_json("Name")::VARCHAR, 'null')
              || ',"Address":' || COALESCE(to_json("Address")::VARCHAR, 'null')
              || ',"Phone":' || COALESCE(to_json("Phone")::VARCHAR, 'null')
              || ',"Email":' || COALESCE(to_json("Email")::VARCHAR, 'null')
              || ',"BirthDate":' || COALESCE('"' || strftime("BirthDate", '%Y-%m-%dT%H:%M:%S.%f') || '"', 'null')
              || '}'), 32) AS _row_hash
FROM tbcustomers
