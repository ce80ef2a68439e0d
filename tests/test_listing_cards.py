def test_gradcracker_cards_and_details(spark):
    from careerlake.sources import gradcracker as G

    # Made-up listing and detail pages.
    listing = """<main><article wire:key="1"><figure><a href="/hub/acme"><img alt=" Acme "></a></figure>
      <h2><a href="/hub/acme/jobs/1">Graduate Engineer</a></h2><h3>Mechanical</h3>
      <div>Deadline: 31 March
      </div><dl><dt>Salary</dt><dd> £30,000
      </dd><dt> Location </dt><dd>Leeds</dd></dl></article></main>"""
    detail = '<div class="body-content"> Build things. </div>'
    cards = G.listing_cards(listing, "https://www.gradcracker.com/search/engineering")
    assert cards[0]["job_url"] == "https://www.gradcracker.com/hub/acme/jobs/1"
    assert cards[0]["employer"] == "Acme" and cards[0]["deadline"] == "31 March"
    assert cards[0]["salary"] == "£30,000" and cards[0]["location"] == "Leeds"
    pages = spark.createDataFrame([(1, "https://www.gradcracker.com/search/engineering", listing),
                                   (2, "https://www.gradcracker.com/hub/acme/jobs/1", detail)],
                                  "page_id long, url string, html string")
    rows = G.ingest_gradcracker(pages).collect()
    assert len(rows) == 1 and rows[0]["job_description"] == "Build things."
