SELECT passenger_seq, passenger_id, born, age FROM aged_passengers
